-- uses: review_labels
WITH listed AS (
    SELECT split, orientation, review_id, unnest(list_distinct(genres)) AS genre FROM review_labels
), numbered AS (
    SELECT orientation, genre, genre AS decoded_genre,
           (row_number() OVER (PARTITION BY orientation ORDER BY count(*) DESC, genre) - 1)::INT
               AS genre_id
    FROM listed
    WHERE split = 'train'
    GROUP BY orientation, genre
)
SELECT split, orientation, review_id, genre, genre_id, decoded_genre
FROM listed
LEFT JOIN numbered USING (orientation, genre)
