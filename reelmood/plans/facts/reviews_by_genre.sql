-- uses: review_labels
SELECT split, orientation, unnest(genres) AS genre, review_id, film_id, mentions
FROM annotated_reviews
JOIN review_labels USING (split, orientation, review_id)
