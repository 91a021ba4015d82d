-- uses: likelihoods
SELECT orientation, genre, count(*) FILTER (w > 0)::INT AS n_nonzero,
       list(w ORDER BY vocab_index) AS features
FROM likelihoods
GROUP BY ALL
