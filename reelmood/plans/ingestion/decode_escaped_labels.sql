-- uses: any_labels
SELECT split, orientation, line_offset, review_id, film_id, genres
FROM any_labels
WHERE origin = 'escaped'
