-- uses: files, tries
WITH tried AS (
    SELECT file_path, split, orientation, review_id, count(try_no)::INT AS attempts,
           arg_max(outcome, try_no) AS last_error,
           coalesce(bool_or(outcome = 'ok'), false) AS is_answered
    FROM files
    LEFT JOIN (FROM tries WHERE try_no <= 4) USING (file_path)
    WHERE file_no IS NOT NULL
    GROUP BY ALL
), judged AS (
    SELECT *, bool_or(is_answered) OVER (PARTITION BY split, orientation, review_id) AS is_covered
    FROM tried
    LEFT JOIN (SELECT DISTINCT split, orientation, review_id, true AS is_stored
               FROM annotated_reviews) USING (split, orientation, review_id)
)
SELECT unnest(CASE WHEN is_stored THEN ['upsert'] ELSE ['resume', 'upsert'] END) AS job,
       file_path, split, orientation, review_id, attempts, last_error,
       CASE WHEN is_covered THEN 'covered' WHEN is_stored THEN 'stale' ELSE 'missing' END AS effect
FROM judged
WHERE NOT is_answered
