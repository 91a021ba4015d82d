-- uses: query_entities, entries
SELECT query_id, genre, entity, query_sent,
       max(1 - abs(avg_sent - query_sent)) FILTER (orientation = 'pos') AS pos_similarity,
       max(1 - abs(avg_sent - query_sent)) FILTER (orientation = 'neg') AS neg_similarity
FROM query_entities
JOIN entries USING (entity)
GROUP BY ALL
