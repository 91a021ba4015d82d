-- uses: tries
SELECT make_timestamp(epoch_us(called_at) // 3600000000 * 3600000000) AS hour_start,
       count(*) AS n_calls, count(*) FILTER (outcome <> 'ok') AS n_failed,
       count(*) FILTER (epoch_us(logged_at) - epoch_us(called_at) > 3600000000) AS n_late,
       n_failed / n_calls AS failure_rate
FROM tries
GROUP BY hour_start
