-- uses: positional_pairs
SELECT * EXCLUDE (names), coalesce(review_id = row_index, false) AS aligned FROM positional_pairs
