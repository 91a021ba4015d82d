-- uses: entries
WITH versions AS (
    SELECT 3 AS profile_version, orientation, genre, entity, tfidf, avg_sent, std_sent FROM entries
    UNION ALL
    SELECT 1, orientation, genre, entity,
           count(*) * ln((count(DISTINCT genre) OVER (PARTITION BY orientation) + 1)
                         / (count(*) OVER (PARTITION BY orientation, entity) + 1)),
           avg(sentiment), NULL
    FROM genre_mentions
    WHERE split = 'train' AND genre IS NOT NULL
    GROUP BY orientation, genre, entity
)
SELECT * FROM versions WHERE genre IN ('Chiller', 'Chronicle', 'Farce', 'Reportage')
