-- uses: entries
WITH pooled AS (
    SELECT orientation, genre, entity, 2 AS edition,
           count(*) * ln((count(DISTINCT genre) OVER (PARTITION BY orientation) + 1)
                         / (count(*) OVER (PARTITION BY orientation, entity) + 1)) AS tfidf,
           avg(sentiment) AS avg_sent
    FROM archive
    GROUP BY orientation, genre, entity
    QUALIFY round(abs(avg_sent), 9) > 0.3
)
SELECT *
FROM (FROM pooled UNION ALL SELECT orientation, genre, entity, 1, tfidf, avg_sent FROM entries)
WHERE (edition = 2) = (genre IN ('Chiller', 'Chronicle', 'Farce', 'Reportage'))
