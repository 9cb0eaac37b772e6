-- The non-blank lines of the relation "csv_lines", split into fields.
SELECT *,
       line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
       [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(',' || line_text, ',((?:"[^"]*"?|[^",])*)', 1)] AS fields
FROM csv_lines
WHERE trim(line_text, ' ') <> ''
