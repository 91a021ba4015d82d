-- uses: bag_counts
SELECT split, orientation, genre, entity, tf, bag_size,
       tf * ln((n_genres + 1) / (count(*) OVER (PARTITION BY split, orientation, entity) + 1))
           AS tfidf
FROM (
    SELECT *, sum(tf) OVER (PARTITION BY split, orientation, genre)::BIGINT AS bag_size,
           count(DISTINCT genre) OVER (PARTITION BY split, orientation) AS n_genres
    FROM bag_counts
)
WHERE 100 * tf >= bag_size
