-- uses: likelihoods
WITH predictions AS (
    SELECT split, orientation, bags.genre, likelihoods.genre AS predicted_genre,
           any_value(log_prior) + sum(bags.tf * idf * theta) AS raw
    FROM bag_counts AS bags
    JOIN likelihoods USING (orientation, entity)
    GROUP BY ALL
), best AS (
    SELECT DISTINCT ON (split, orientation, genre)
           split, orientation, genre, predicted_genre, coalesce(raw, log_prior) AS score
    FROM (SELECT DISTINCT split, orientation, genre FROM bag_counts)
    JOIN (SELECT * RENAME (genre AS predicted_genre) FROM trained_genres) USING (orientation)
    LEFT JOIN predictions USING (split, orientation, genre, predicted_genre)
    ORDER BY round(score, 6) DESC, predicted_genre
)
SELECT split, orientation, genre, predicted_genre, score AS raw,
       avg(hit) OVER corpus AS accuracy, avg(hit * 2 / (1 + n_alike)) OVER corpus AS f1
FROM (SELECT *, (genre = predicted_genre)::INT AS hit,
             count(*) OVER (PARTITION BY split, orientation, predicted_genre) AS n_alike
      FROM best)
WINDOW corpus AS (PARTITION BY split, orientation)
