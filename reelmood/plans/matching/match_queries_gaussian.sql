-- uses: query_entities, entries
SELECT query_id, orientation, genre, entity, row_number() OVER profile::INT AS rank,
       tfidf, avg_sent, query_sent, 1 - abs(avg_sent - query_sent) AS similarity
FROM query_entities
JOIN entries USING (entity)
WINDOW profile AS (PARTITION BY query_id, orientation, genre ORDER BY round(tfidf, 6) DESC, entity)
