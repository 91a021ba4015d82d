-- uses: answered_files
SELECT file_path, split, orientation, review_id, mentions FROM answered_files
