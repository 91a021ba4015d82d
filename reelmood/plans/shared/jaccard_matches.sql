-- Each folded query entity's histogram overlap with every entry of that entity.
-- uses: query_entities, entries
WITH paired AS (
    SELECT *,
           [[sent_hist[place + 1],
             (abs(query_sent) <= 5 AND least(floor(2 * query_sent) + 10, 19) = place)::INT]
            FOR place IN range(20)] AS bins
    FROM query_entities
    JOIN entries USING (entity)
)
SELECT query_id, orientation, genre, entity, tfidf, query_sent,
       (1 + list_sum([list_min(bin) FOR bin IN bins]))
           / (1 + list_sum([list_max(bin) FOR bin IN bins])) AS similarity
FROM paired
