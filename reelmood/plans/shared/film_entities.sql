-- Statistics and IDF of every film and trimmed entity.
-- uses: review_labels
SELECT *, ln((count(DISTINCT film_id) OVER () + 1)
             / (count(*) OVER (PARTITION BY entity) + 1)) AS idf
FROM (
    SELECT film_id, trim(item.entity) AS entity, count(*) AS num_sents,
           avg(item.sentiment::DOUBLE) AS avg_sent,
           coalesce(stddev_samp(item.sentiment::DOUBLE), 0) AS std_sent
    FROM annotated_reviews
    JOIN review_labels USING (split, orientation, review_id), unnest(mentions) AS mentioned(item)
    WHERE film_id IS NOT NULL
    GROUP BY ALL
)
