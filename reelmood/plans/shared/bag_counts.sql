-- Mentions per corpus, genre and untrimmed entity.
SELECT split, orientation, genre, entity, count(*) AS tf
FROM genre_mentions
WHERE genre IS NOT NULL
GROUP BY ALL
