-- uses: likelihoods, query_mentions
WITH evidence AS (
    SELECT query_id, orientation, genre, sum(theta) AS total
    FROM (SELECT DISTINCT query_id, cleaned AS entity FROM query_mentions)
    JOIN likelihoods USING (entity)
    GROUP BY ALL
)
SELECT query_id, orientation, genre, log_prior + coalesce(total, 0) AS raw,
       1 - raw / nullif(sum(raw) OVER (PARTITION BY query_id, orientation), 0) AS share
FROM (SELECT *, unnest((SELECT list(DISTINCT query_id) FROM query_texts)) AS query_id
      FROM trained_genres)
LEFT JOIN evidence USING (query_id, orientation, genre)
