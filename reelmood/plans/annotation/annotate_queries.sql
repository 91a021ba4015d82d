-- uses: query_mentions
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY text_id, place) - 1 AS pos,
       text_id, trim(lemma) AS entity, sentiment
FROM query_mentions
