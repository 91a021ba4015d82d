-- uses: files
SELECT file_path, split, orientation, review_id, strlen(body) AS n_bytes,
       CASE WHEN file_no IS NULL THEN 'bad_name'
            WHEN body = '' THEN 'empty'
            WHEN count(*) OVER (PARTITION BY split, orientation, file_no) > 1 THEN 'repeated_id'
       END AS problem,
       body
FROM files
