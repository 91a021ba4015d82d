-- uses: review_labels
SELECT genre, count(*) AS n_reviews, count(*) FILTER (list_unique(genres) = 1) AS n_only,
       count(DISTINCT film_id) AS n_films, count(DISTINCT (split, orientation))::INT AS n_corpora
FROM review_labels, unnest(list_distinct(genres)) AS listed(genre)
GROUP BY genre
