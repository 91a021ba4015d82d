-- uses: archive_stats
SELECT split, orientation, genre, entity, row_number() OVER profile::INT AS rank,
       tfidf, avg_sent, std_sent, num_sents
FROM archive_stats
WHERE salient
WINDOW profile AS (PARTITION BY split, orientation, genre ORDER BY round(tfidf, 6) DESC, entity)
QUALIFY rank <= 20
