-- Statistics and folded value of every query and trimmed entity.
-- uses: query_mentions
SELECT query_id, entity, len(items) AS n_query, list_avg(items) AS query_avg,
       coalesce(list_stddev_samp(items), 0) AS query_std,
       list_reduce(items, lambda a, b: (a + b) / 2) AS query_sent,
       [len(list_filter(items, lambda x: abs(x) <= 5 AND least(floor(2 * x) + 10, 19) = place))
        FOR place IN range(20)] AS query_hist
FROM (
    SELECT query_id, trim(cleaned) AS entity,
           list(sentiment::DOUBLE ORDER BY text_id, place) AS items
    FROM query_mentions
    GROUP BY ALL
)
