-- Each query's ranked scores against the training profiles.
-- uses: query_entities, entries
SELECT query_id, orientation, genre, count(*) AS n_shared,
       sum(tfidf * (1 - abs(avg_sent - query_sent))) AS score,
       row_number() OVER (
           PARTITION BY query_id ORDER BY round(score, 6) DESC, orientation, genre)::INT AS rank
FROM query_entities
JOIN entries USING (entity)
GROUP BY query_id, orientation, genre
