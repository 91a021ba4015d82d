-- uses: archive_stats
SELECT split, orientation, genre, entity, num_sents AS tf, tfidf,
       dense_rank() OVER (PARTITION BY split, orientation ORDER BY total_count DESC, entity) - 1
           AS vocab_index
FROM archive_stats
