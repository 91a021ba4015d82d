SELECT split, orientation, row_index,
       row_number() OVER (PARTITION BY split, orientation ORDER BY row_pos, row_index) AS row_no,
       row_index - row_no AS shift
FROM label_rows
