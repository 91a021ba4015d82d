-- uses: listed_files, review_labels
SELECT split, orientation, list_pos::INT AS list_pos, file_path, review_id, body, genres
FROM listed_files
LEFT JOIN review_labels USING (split, orientation, review_id)
WHERE list_pos <= 10
