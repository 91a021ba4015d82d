-- uses: bag_counts
WITH counts AS (
    SELECT *, count(DISTINCT genre) OVER (PARTITION BY orientation) AS k
    FROM bag_counts WHERE split = 'train' AND genre <> 'NA'
), terms AS (
    SELECT orientation, entity, ln((any_value(k) + 1) / (count(*) + 1)) AS idf
    FROM counts
    GROUP BY orientation, entity
    QUALIFY row_number() OVER (PARTITION BY orientation ORDER BY sum(tf) DESC, entity) <= 262144
), classes AS (
    SELECT DISTINCT orientation, genre FROM counts
), model AS (
    SELECT orientation, genre, entity, coalesce(tf, 0) * idf + 1 AS smoothed,
           idf * ln(smoothed / sum(smoothed) OVER (PARTITION BY orientation, genre)) AS term
    FROM terms JOIN classes USING (orientation)
    LEFT JOIN counts USING (orientation, genre, entity)
), scores AS (
    SELECT split, orientation, review_id, count(term)::INT AS n_entities, genre,
           coalesce(sum(term), 0) AS score,
           exp(score - max(score) OVER (PARTITION BY split, orientation, review_id)) AS odds
    FROM (SELECT DISTINCT split, orientation, review_id, entity
          FROM genre_mentions WHERE genre = 'NA')
    JOIN classes USING (orientation)
    LEFT JOIN model USING (orientation, genre, entity)
    GROUP BY split, orientation, review_id, genre
)
SELECT split, orientation, review_id, n_entities, genre, odds / sum(odds) OVER review AS probability
FROM scores
WINDOW review AS (PARTITION BY split, orientation, review_id)
QUALIFY row_number() OVER (review ORDER BY round(score, 6) DESC, genre) = 1
