SELECT file_name, line_no,
       CASE WHEN list_unique(safe_names) < len(safe_names) THEN 'header_clash'
            WHEN flaw IS NOT NULL THEN flaw
            WHEN len(malformed) > 0 THEN 'bad_number' END AS reason,
       CASE WHEN reason = 'bad_number' THEN malformed[1] END AS bad_column,
       line_text
FROM (
    SELECT *,
           [{name: name, text: trim(fields[list_position(safe_names, name)], ' ')}
            FOR name IN ['a1_score', 'a2_score', 'a3_score', 'a4_score', 'a5_score', 'a6_score', 'a7_score',
                         'a8_score', 'a9_score', 'a10_score', 'age', 'result']] AS numbers,
           [n.name FOR n IN numbers
            IF n.text NOT IN ('', '?')
               AND NOT (regexp_full_match(n.text, '[+-]?[0-9]+') AND try_cast(n.text AS INT) IS NOT NULL)] AS malformed
    FROM {{upload_lines}}
    WHERE NOT is_header
)
WHERE reason IS NOT NULL
