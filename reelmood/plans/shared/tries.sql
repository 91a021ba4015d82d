-- Distinct calls, numbered per file.
SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY call_id) AS try_no
FROM (SELECT DISTINCT ON (call_id) * FROM annotator_calls)
