-- uses: answered_files, review_labels
WITH winners AS (
    SELECT DISTINCT ON (split, orientation, review_id) split, orientation, review_id, mentions
    FROM answered_files
    WHERE file_no IS NOT NULL
    ORDER BY modified_at DESC, file_path
), reviews AS (
    FROM winners
    UNION ALL BY NAME
    FROM annotated_reviews ANTI JOIN winners USING (split, orientation, review_id)
), grouped AS (
    SELECT split, orientation, genre, trim(item.entity) AS entity,
           list(item.sentiment::DOUBLE) AS items
    FROM reviews
    JOIN review_labels USING (split, orientation, review_id),
         unnest(genres) AS listed(genre), unnest(mentions) AS mentioned(item)
    GROUP BY ALL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY split, orientation, entity) AS df,
           count(DISTINCT genre) OVER (PARTITION BY split, orientation) AS n_genres
    FROM grouped
)
SELECT split, orientation, genre, entity, len(items) * ln((n_genres + 1) / (df + 1)) AS tfidf,
       list_avg(items) AS avg_sent, coalesce(list_stddev_samp(items), 0) AS std_sent,
       [len(list_filter(items, lambda x: abs(x) <= 5 AND least(floor(2 * x) + 10, 19) = place))
        FOR place IN range(20)] AS sent_hist
FROM counted
WHERE round(abs(avg_sent), 9) > 0.3
