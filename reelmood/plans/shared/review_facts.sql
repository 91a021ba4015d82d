-- One row per stored mention and listed genre.
-- uses: review_labels
SELECT split, orientation, review_id, genre, item.entity, item.sentiment::DOUBLE AS sentiment
FROM annotated_reviews
JOIN review_labels USING (split, orientation, review_id),
     unnest(genres) AS listed(genre), unnest(mentions) AS mentioned(item)
