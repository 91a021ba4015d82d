WITH cut AS (
    SELECT file_path, regexp_split_to_array(body, '\r\n|\r|\n') AS pieces,
           CASE WHEN pieces[-1] = '' THEN array_pop_back(pieces) ELSE pieces END AS lines
    FROM review_files
)
SELECT file_path, len(lines)::INT AS n_lines, coalesce(array_to_string(lines, ' '), '') AS one_line
FROM cut
