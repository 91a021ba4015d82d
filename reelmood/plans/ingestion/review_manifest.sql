-- uses: listed_files
SELECT file_path, split, orientation, file_no, list_pos,
       greatest(file_no - lag(file_no, 1, -1) OVER corpus - 1, 0) AS missing_before
FROM listed_files
WINDOW corpus AS (PARTITION BY split, orientation ORDER BY list_pos)
