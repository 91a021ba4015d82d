-- uses: query_mentions
WITH salient AS (
    SELECT query_id, trim(lemma) AS entity, avg(sentiment::DOUBLE) AS mean,
           coalesce(stddev_samp(sentiment::DOUBLE), abs(mean)) AS deviation
    FROM query_mentions
    GROUP BY query_id, entity
    HAVING round(abs(mean), 9) > 0.3
)
SELECT query_id,
       list_sort(list_distinct(list(entity))) AS entities,
       list_sort(list_distinct(list(round(mean, 9)))) AS avg_sents,
       list_sort(list_distinct(list(round(deviation, 9)))) AS std_sents
FROM (SELECT DISTINCT query_id FROM query_texts)
LEFT JOIN salient USING (query_id)
GROUP BY query_id
