-- Each review's film and genres.
-- uses: any_labels
SELECT split, orientation, review_id, film_id, payload_state, genres
FROM any_labels
WHERE origin = 'base64'
