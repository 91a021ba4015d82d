-- uses: answered_files
WITH winners AS (
    SELECT DISTINCT ON (split, orientation, review_id) split, orientation, review_id, mentions
    FROM answered_files
    WHERE file_no IS NOT NULL
    ORDER BY modified_at DESC, file_path
)
SELECT *, 'replaced' AS action
FROM winners SEMI JOIN annotated_reviews USING (split, orientation, review_id)
UNION ALL
SELECT *, 'inserted'
FROM winners ANTI JOIN annotated_reviews USING (split, orientation, review_id)
UNION ALL
SELECT split, orientation, review_id, mentions, 'kept'
FROM annotated_reviews ANTI JOIN winners USING (split, orientation, review_id)
