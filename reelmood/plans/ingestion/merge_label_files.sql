-- uses: any_labels
SELECT DISTINCT ON (split, orientation, review_id)
       split, orientation, review_id, film_id, genres, origin
FROM any_labels
ORDER BY payload_state <> 'ok', origin <> 'base64', line_offset DESC
