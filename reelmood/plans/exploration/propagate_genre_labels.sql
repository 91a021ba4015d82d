-- uses: archive
WITH RECURSIVE links AS (
    SELECT *, count(*) OVER (PARTITION BY corpus, entity) AS n_reviews,
           count(*) OVER (PARTITION BY corpus, review_id) AS n_entities
    FROM (SELECT DISTINCT [split, orientation] AS corpus, review_id, entity FROM archive)
), fixed AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY corpus, review_id) AS score
    FROM (SELECT DISTINCT [split, orientation] AS corpus, review_id, genre
          FROM archive WHERE genre <> 'NA')
), vectors AS (
    SELECT 0 AS step, true AS is_fixed, corpus, review_id, genre, score FROM fixed
    UNION ALL (
        WITH current AS (SELECT * FROM vectors WHERE step < 5)
        SELECT step + 1, true, corpus, review_id, genre, score FROM current WHERE is_fixed
        UNION ALL
        SELECT step + 1, false, corpus, review_id, genre, sum(mean / n_entities)
        FROM (SELECT step, corpus, entity, genre, sum(score / n_reviews) AS mean
              FROM current JOIN links USING (corpus, review_id)
              GROUP BY ALL)
        JOIN (FROM links ANTI JOIN fixed USING (corpus, review_id)) USING (corpus, entity)
        GROUP BY step, corpus, review_id, genre
    )
)
SELECT corpus[1] AS split, corpus[2] AS orientation, review_id, genre, score
FROM vectors
WHERE step = 5 AND NOT is_fixed
