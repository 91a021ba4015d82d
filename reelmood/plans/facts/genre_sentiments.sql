-- uses: archive
SELECT split, orientation, genre,
       list({sentiment: sentiment, n: n} ORDER BY sentiment) AS sentiments,
       sum(n)::BIGINT AS n_values
FROM (SELECT split, orientation, genre, sentiment, count(*) AS n FROM archive GROUP BY ALL)
GROUP BY ALL
