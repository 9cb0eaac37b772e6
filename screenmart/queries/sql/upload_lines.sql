-- The non-blank lines of the uploads, each with its file's header and the first flaw in its shape.
WITH csv_lines AS (FROM clinic_lines),
records AS {{csv_records}}
SELECT line.*,
       [lower(trim(regexp_replace(name, '[^A-Za-z0-9]+', '_', 'g'), '_')) FOR name IN head.fields] AS safe_names,
       CASE WHEN line.line_text = head.line_text THEN 'repeated_header'
            WHEN len(string_split(line.line_text, '"')) % 2 = 0 THEN 'open_quote'
            WHEN len(line.fields) <> len(head.fields) THEN 'field_count' END AS flaw
FROM records line
JOIN records head ON head.is_header AND head.file_name = line.file_name
