-- uses: label_lines
SELECT split, orientation, line_offset, verdict,
       data[1]::BIGINT AS row_pos, data[2]::BIGINT AS row_index,
       CASE WHEN regexp_full_match(data[3], '[0-9]{1,9}') THEN data[3]::INT END AS film_id,
       CASE WHEN data[4] = '' THEN 'b''''' ELSE data[4] END AS genre_raw
FROM label_lines
