-- uses: archive_stats
SELECT split, orientation, genre, entity, num_sents AS tf, df::INT AS df,
       CASE WHEN df < 2 THEN 0 ELSE tfidf END AS tfidf
FROM archive_stats
