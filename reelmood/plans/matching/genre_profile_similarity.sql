-- uses: entries
WITH normed AS (
    SELECT *, sqrt(sum(tfidf * tfidf) OVER (PARTITION BY orientation, genre)) AS norm FROM entries
)
SELECT orientation, a.genre AS genre_a, b.genre AS genre_b, count(*) AS n_shared,
       sum(a.tfidf * b.tfidf) / nullif(any_value(a.norm * b.norm), 0) AS cosine,
       avg((1 + list_sum([least(a.sent_hist[bin], b.sent_hist[bin]) FOR bin IN range(1, 21)]))
           / (1 + list_sum([greatest(a.sent_hist[bin], b.sent_hist[bin]) FOR bin IN range(1, 21)])))
           AS mean_jaccard
FROM normed AS a
JOIN normed AS b USING (orientation, entity)
WHERE a.genre < b.genre
GROUP BY orientation, genre_a, genre_b
