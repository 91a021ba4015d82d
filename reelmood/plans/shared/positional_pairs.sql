-- The n-th numbered file beside the n-th data line.
-- uses: listed_files, any_labels
SELECT split, orientation, list_pos AS pair_no, file_path, review_id, row_index, names
FROM listed_files
FULL JOIN (
    SELECT split, orientation, review_id AS row_index, names,
           row_number() OVER (PARTITION BY split, orientation ORDER BY line_offset) AS list_pos
    FROM any_labels
    WHERE origin = 'escaped'
) USING (split, orientation, list_pos)
