-- uses: archive, review_facts
WITH grouped AS (
    SELECT split, orientation, genre, trim(entity) AS entity, list(sentiment) AS items,
           CASE WHEN bool_and(is_old) THEN 'kept'
                WHEN bool_or(is_old) THEN 'updated' ELSE 'inserted' END AS action
    FROM (SELECT *, true AS is_old FROM archive
          UNION ALL BY NAME
          SELECT *, false AS is_old FROM review_facts)
    GROUP BY ALL
)
SELECT split, orientation, genre, entity, len(items) AS num_sents, list_avg(items) AS avg_sent,
       coalesce(list_stddev_samp(items), 0) AS std_sent,
       [len(list_filter(items, lambda x: abs(x) <= 5 AND least(floor(2 * x) + 10, 19) = place))
        FOR place IN range(20)] AS sent_hist,
       action
FROM grouped
