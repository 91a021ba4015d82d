-- Statistics and weight of every corpus, genre and trimmed entity.
-- uses: archive
SELECT * EXCLUDE (bins),
       [len(list_filter(bins, lambda bin: bin = place)) FOR place IN range(20)] AS sent_hist,
       round(abs(avg_sent), 9) > 0.3 AS salient,
       count(*) OVER (PARTITION BY split, orientation, entity) AS df,
       count(DISTINCT genre) OVER (PARTITION BY split, orientation) AS n_genres,
       num_sents * ln((n_genres + 1) / (df + 1)) AS tfidf,
       sum(num_sents) OVER (PARTITION BY split, orientation, entity) AS total_count
FROM (
    SELECT split, orientation, genre, entity, count(*) AS num_sents, avg(sentiment) AS avg_sent,
           coalesce(stddev_samp(sentiment), 0) AS std_sent, list(bin) AS bins
    FROM archive
    GROUP BY ALL
)
