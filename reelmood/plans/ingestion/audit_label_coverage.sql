-- uses: listed_files, review_labels
WITH ids AS (
    SELECT split, orientation, review_id, count(*) AS n_rows, sum(size) AS n_mentions
    FROM (
        SELECT split, orientation, review_id, len(mentions) AS size FROM annotated_reviews
        UNION ALL
        SELECT split, orientation, review_id, 0 FROM listed_files
    )
    GROUP BY ALL
)
SELECT split, orientation,
       count(n_rows) AS n_review_ids,
       count(*) FILTER (n_rows > 1) AS n_repeated_ids,
       count(*) FILTER (genres IS NULL) AS n_unlabelled_ids,
       count(genres) AS n_labels,
       count(*) FILTER (n_rows IS NULL) AS n_unused_labels,
       count(*) FILTER (payload_state <> 'ok') AS n_na_labels,
       coalesce(sum(n_mentions) FILTER (genres IS NULL), 0)::BIGINT AS n_lost_mentions
FROM ids
FULL JOIN review_labels USING (split, orientation, review_id)
GROUP BY ALL
