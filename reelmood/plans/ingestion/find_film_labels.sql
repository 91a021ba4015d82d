-- uses: review_labels
SELECT split, orientation, review_id, film_id, genres,
       coalesce(film_id = 271829, false) AS by_film, list_contains(genres, 'Farce') AS by_genre
FROM review_labels
WHERE by_film OR by_genre
