-- uses: entries
SELECT orientation, genre, count(train.avg_sent * test.avg_sent) AS n_both,
       count(*) FILTER (test.avg_sent IS NULL) AS n_train_only,
       count(*) FILTER (train.avg_sent IS NULL) AS n_test_only,
       count(*) FILTER (sign(train.avg_sent) <> sign(test.avg_sent)) AS n_flipped,
       avg(abs(train.avg_sent - test.avg_sent)) AS mean_shift
FROM entries AS train
FULL JOIN (FROM archive_stats WHERE split = 'test' AND salient) AS test
    USING (orientation, genre, entity)
GROUP BY ALL
