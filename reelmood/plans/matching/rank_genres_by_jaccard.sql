-- uses: jaccard_matches
SELECT query_id, orientation, genre, count(*) AS n_shared, sum(tfidf * similarity) AS score,
       row_number() OVER (
           PARTITION BY query_id ORDER BY round(score, 6) DESC, orientation, genre)::INT AS rank
FROM jaccard_matches
GROUP BY query_id, orientation, genre
