-- uses: folded_files, review_labels
WITH counted AS (
    SELECT split, orientation, genre, entity, count(*) AS tf, avg(sentiment) AS sentiment,
           sum(count(*)) OVER term AS total_count, count(*) OVER term AS df,
           count(DISTINCT genre) OVER (PARTITION BY split, orientation) AS n_genres
    FROM folded_files
    JOIN review_labels USING (split, orientation, review_id), unnest(genres) AS listed(genre)
    GROUP BY split, orientation, genre, entity
    WINDOW term AS (PARTITION BY split, orientation, entity)
)
SELECT split, orientation, genre, entity, tf * ln((n_genres + 1) / (df + 1)) AS tfidf,
       dense_rank() OVER (PARTITION BY split, orientation ORDER BY total_count DESC, entity) - 1
           AS vocab_index,
       sentiment
FROM counted
