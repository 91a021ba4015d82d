-- uses: jaccard_matches
SELECT query_id, genre, entity, query_sent,
       max(similarity) FILTER (orientation = 'pos') AS pos_similarity,
       max(similarity) FILTER (orientation = 'neg') AS neg_similarity
FROM jaccard_matches
GROUP BY ALL
