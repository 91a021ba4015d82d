-- uses: likelihoods, query_mentions
WITH bags AS (
    SELECT query_id, trim(lemma) AS entity
    FROM query_mentions
    GROUP BY query_id, entity
    HAVING round(abs(avg(sentiment::DOUBLE)), 9) > 0.3
), evidence AS (
    SELECT query_id, orientation, genre, sum(idf * theta) AS total
    FROM bags JOIN likelihoods USING (entity)
    GROUP BY ALL
), scores AS (
    SELECT query_id, orientation, genre, log_prior + coalesce(total, 0) AS raw,
           exp(raw - max(raw) OVER (PARTITION BY query_id, orientation)) AS odds
    FROM (SELECT *, unnest((SELECT list(DISTINCT query_id) FROM query_texts)) AS query_id
          FROM trained_genres)
    LEFT JOIN evidence USING (query_id, orientation, genre)
)
SELECT query_id, orientation, genre,
       row_number() OVER (bag ORDER BY round(raw, 6) DESC, genre)::INT AS rank,
       raw, odds / sum(odds) OVER bag AS probability
FROM scores
WINDOW bag AS (PARTITION BY query_id, orientation)
QUALIFY rank <= 9
