-- Raw label lines split into fields, without headers and empty lines.
SELECT split, orientation, line_offset,
       CASE WHEN len(fields) <> 4 THEN 'field_count'
            WHEN regexp_full_match(fields[1], '[0-9]{1,18}')
             AND regexp_full_match(fields[2], '[0-9]{1,18}') THEN 'ok'
            ELSE 'bad_number' END AS verdict,
       CASE WHEN verdict = 'ok' THEN fields END AS data
FROM (SELECT *, string_split(raw_line, chr(9)) AS fields FROM escaped_label_lines)
WHERE raw_line <> '' AND fields <> ['', 'index', 'ID', 'GENRE']
