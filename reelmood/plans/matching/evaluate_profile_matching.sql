-- uses: entries, review_labels
WITH means AS (
    SELECT split, orientation, review_id, trim(item.entity) AS entity,
           avg(item.sentiment::DOUBLE) AS mean
    FROM annotated_reviews, unnest(mentions) AS mentioned(item)
    WHERE split = 'test'
    GROUP BY ALL
), scores AS (
    SELECT means.split, means.orientation, review_id, entries.orientation AS best_orientation,
           genre AS best_genre, sum(tfidf * (1 - abs(avg_sent - mean))) AS score
    FROM means JOIN entries USING (entity)
    GROUP BY ALL
)
SELECT DISTINCT ON (orientation, review_id)
       orientation, review_id, best_orientation, best_genre, score,
       best_orientation = orientation AS orientation_hit,
       list_contains(genres, best_genre) AS genre_hit
FROM scores
JOIN review_labels USING (split, orientation, review_id)
ORDER BY round(score, 6) DESC, best_orientation, best_genre
