-- uses: answered_files, review_labels
WITH grouped AS (
    SELECT split, orientation, genre, trim(item.entity) AS entity,
           list(item.sentiment::DOUBLE) AS items
    FROM answered_files
    JOIN review_labels USING (split, orientation, review_id),
         unnest(genres) AS listed(genre), unnest(mentions) AS mentioned(item)
    WHERE file_no IS NOT NULL
    GROUP BY ALL
), counted AS (
    SELECT *, sum(len(items)) OVER term AS total_count, count(*) OVER term AS df,
           count(DISTINCT genre) OVER (PARTITION BY split, orientation) AS n_genres
    FROM grouped
    WINDOW term AS (PARTITION BY split, orientation, entity)
)
SELECT split, orientation, genre, entity, len(items) * ln((n_genres + 1) / (df + 1)) AS tfidf,
       dense_rank() OVER (PARTITION BY split, orientation ORDER BY total_count DESC, entity) - 1
           AS vocab_index,
       list_avg(items) AS avg_sent, coalesce(list_stddev_samp(items), 0) AS std_sent,
       [len(list_filter(items, lambda x: abs(x) <= 5 AND least(floor(2 * x) + 10, 19) = place))
        FOR place IN range(20)] AS sent_hist
FROM counted
QUALIFY round(abs(avg_sent), 9) > 0.3
