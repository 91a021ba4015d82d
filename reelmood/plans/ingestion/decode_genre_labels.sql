-- uses: review_labels
SELECT split, orientation, review_id, film_id, payload_state, genres FROM review_labels
