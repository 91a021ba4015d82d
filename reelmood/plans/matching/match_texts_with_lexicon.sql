-- uses: lexicon_entries
WITH folded AS (
    SELECT query_id, entity,
           list_reduce(list(sentiment::DOUBLE ORDER BY text_id, pos), lambda a, b: (a + b) / 2)
               AS query_sent
    FROM lexicon_mentions
    JOIN query_texts USING (text_id)
    GROUP BY query_id, entity
)
SELECT DISTINCT ON (query_id)
       query_id, orientation, genre, count(*) AS n_shared,
       sum(tfidf * (1 - abs(avg_sent - query_sent))) AS score
FROM folded
JOIN lexicon_entries USING (entity)
WHERE split = 'train'
GROUP BY query_id, orientation, genre
ORDER BY round(score, 6) DESC, orientation, genre
