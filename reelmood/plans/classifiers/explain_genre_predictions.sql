-- uses: likelihoods, query_mentions
WITH terms AS (
    SELECT query_id, orientation, entity, genre, idf * theta AS term
    FROM (SELECT DISTINCT query_id, trim(cleaned) AS entity FROM query_mentions)
    JOIN likelihoods USING (entity)
), places AS (
    SELECT query_id, orientation, genre,
           row_number() OVER (PARTITION BY query_id, orientation
                              ORDER BY round(sum(term), 6) DESC, genre) AS place
    FROM terms
    GROUP BY query_id, orientation, genre
), margins AS (
    SELECT query_id, orientation, entity, arg_min(genre, place) AS genre,
           arg_max(genre, place) AS runner_up, arg_min(term, place) - arg_max(term, place) AS margin
    FROM terms JOIN places USING (query_id, orientation, genre)
    WHERE place <= 2
    GROUP BY ALL
    HAVING count(*) = 2
)
SELECT query_id, orientation, entity, row_number() OVER bag::INT AS rank, genre, runner_up, margin
FROM margins
WINDOW bag AS (PARTITION BY query_id, orientation ORDER BY round(margin, 6) DESC, entity)
QUALIFY rank <= 5
