-- uses: archive_stats
SELECT split, orientation, genre, entity, tfidf,
       dense_rank() OVER (PARTITION BY split, orientation ORDER BY total_count DESC, entity) - 1
           AS vocab_index,
       avg_sent, std_sent, sent_hist
FROM archive_stats
QUALIFY salient
