-- One folded value per numbered, answered file and entity.
-- uses: answered_files, named_entities
SELECT file_path, split, orientation, review_id, cleaned AS entity,
       list_reduce(list(sentiment::DOUBLE ORDER BY place), lambda a, b: (a + b) / 2) AS sentiment
FROM answered_files
JOIN named_entities ON kind = 'call' AND id = call_id
WHERE file_no IS NOT NULL
GROUP BY file_path, split, orientation, review_id, cleaned
