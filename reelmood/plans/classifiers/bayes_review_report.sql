-- uses: likelihoods
WITH reviews AS (
    SELECT orientation, review_id, list(DISTINCT genre) AS genres, list(DISTINCT entity) AS entities
    FROM genre_mentions
    WHERE split = 'test' AND genre IS NOT NULL
    GROUP BY ALL
), evidence AS (
    SELECT orientation, review_id, genre, sum(idf * theta) AS total
    FROM (SELECT orientation, review_id, unnest(entities) AS entity FROM reviews)
    JOIN likelihoods USING (orientation, entity)
    GROUP BY ALL
), judged AS (
    SELECT orientation, genre, list_contains(genres, genre) AS is_true,
           row_number() OVER (PARTITION BY orientation, review_id
                              ORDER BY round(coalesce(total, 0), 6) DESC, genre) = 1 AS is_predicted
    FROM reviews
    JOIN trained_genres USING (orientation)
    LEFT JOIN evidence USING (orientation, review_id, genre)
)
SELECT orientation, genre, count(*) FILTER (is_true) AS n_true,
       count(*) FILTER (is_predicted) AS n_predicted,
       count(*) FILTER (is_true AND is_predicted) AS n_correct,
       n_correct / nullif(n_predicted, 0) AS precision_rate,
       n_correct / nullif(n_true, 0) AS recall_rate
FROM trained_genres
LEFT JOIN judged USING (orientation, genre)
GROUP BY orientation, genre
