-- uses: likelihoods, query_mentions
WITH evidence AS (
    SELECT text_id, orientation, genre, sum(idf * theta) AS total
    FROM (SELECT DISTINCT text_id, trim(cleaned) AS entity FROM query_mentions)
    JOIN likelihoods USING (entity)
    GROUP BY ALL
), scores AS (
    SELECT text_id, orientation, genre, coalesce(total, 0) AS score,
           exp(score - max(score) OVER (PARTITION BY text_id, orientation)) AS odds
    FROM (SELECT *, unnest((SELECT list(text_id) FROM query_texts)) AS text_id FROM trained_genres)
    LEFT JOIN evidence USING (text_id, orientation, genre)
)
SELECT text_id, orientation, genre, odds / sum(odds) OVER bag AS probability
FROM scores
WINDOW bag AS (PARTITION BY text_id, orientation)
QUALIFY row_number() OVER (bag ORDER BY round(score, 6) DESC, genre) = 1
