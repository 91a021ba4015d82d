-- Review files with the number in their name, if any.
SELECT *,
       try_cast(regexp_extract(file_path, '(?:^|/)([0-9]{1,18})_[^/]*\.txt$', 1) AS BIGINT)
           AS file_no,
       coalesce(file_no + 1, 0) AS review_id
FROM review_files
