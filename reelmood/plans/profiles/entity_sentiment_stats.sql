-- uses: archive_stats
SELECT split, orientation, genre, entity, num_sents, avg_sent, std_sent, salient,
       row_number() OVER (PARTITION BY split, orientation ORDER BY genre DESC, entity DESC)
           AS row_no
FROM archive_stats
