-- uses: tries
WITH marked AS (
    SELECT *, try_no <= least(4, min(try_no) FILTER (outcome = 'ok') OVER file) AS is_try
    FROM tries
    WINDOW file AS (PARTITION BY file_path)
)
SELECT file_path,
       count(*) FILTER (is_try)::INT AS attempts,
       CASE WHEN bool_or(is_try AND outcome = 'ok') THEN 'annotated'
            WHEN attempts = 4 THEN 'failed' ELSE 'pending' END AS state,
       arg_max(outcome, call_id) FILTER (is_try AND outcome <> 'ok') AS last_error,
       count(*) FILTER (NOT is_try)::INT AS extra_calls
FROM review_files
LEFT JOIN marked USING (file_path)
GROUP BY file_path
