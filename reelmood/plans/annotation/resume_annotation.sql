-- uses: answered_files
SELECT file_path, split, orientation, review_id, mentions
FROM answered_files
ANTI JOIN annotated_reviews USING (split, orientation, review_id)
WHERE file_no IS NOT NULL
