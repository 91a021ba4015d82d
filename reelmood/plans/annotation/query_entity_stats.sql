-- uses: query_entities
SELECT query_id, entity, n_query AS n_mentions, query_avg AS avg_sent, query_std AS std_sent,
       query_sent AS folded_sent
FROM query_entities
