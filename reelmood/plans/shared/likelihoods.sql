-- The Naive Bayes model, written out for every genre and vocabulary entity.
-- uses: vocabulary, trained_genres
SELECT orientation, genre, entity, vocab_index, idf, tf, log_prior, coalesce(tf, 0) * idf AS w,
       sum(w + 1) OVER (PARTITION BY orientation, genre) AS smoothed_total,
       ln((w + 1) / smoothed_total) AS theta
FROM vocabulary
JOIN trained_genres USING (orientation)
LEFT JOIN (FROM bag_counts WHERE split = 'train') USING (orientation, genre, entity)
