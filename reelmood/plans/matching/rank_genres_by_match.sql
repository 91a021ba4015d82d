-- uses: query_scores
SELECT query_id, orientation, genre, n_shared, score, rank FROM query_scores
