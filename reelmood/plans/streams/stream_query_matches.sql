-- uses: query_scores
SELECT query_id, orientation, genre, n_shared, score FROM query_scores WHERE rank = 1
