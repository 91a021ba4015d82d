-- Numbered files with their place in their corpus.
-- uses: files
SELECT *,
       row_number() OVER (PARTITION BY split, orientation ORDER BY file_no, file_path) AS list_pos
FROM files
WHERE file_no IS NOT NULL
