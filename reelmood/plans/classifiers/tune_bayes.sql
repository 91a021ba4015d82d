WITH counts AS (
    SELECT orientation, fold, min_tf, min_df, genre, entity,
           (review_id % 3 + 3) % 3 = fold AS held_out, count(*) AS tf
    FROM genre_mentions, unnest([0, 1, 2]) AS folds(fold),
         unnest([1, 2, 5]) AS tfs(min_tf), unnest([1, 2]) AS dfs(min_df)
    WHERE split = 'train' AND genre IS NOT NULL
    GROUP BY ALL
), trials AS (
    SELECT {orientation: orientation, min_tf: min_tf, min_df: min_df, fold: fold} AS trial,
           genre, entity, held_out, tf, CASE WHEN tf >= min_tf THEN tf ELSE 0 END AS floored
    FROM counts
), classes AS (
    SELECT trial, genre, count(*) OVER (PARTITION BY trial) AS k
    FROM trials WHERE NOT held_out GROUP BY trial, genre
), terms AS (
    SELECT trial, entity, ln((any_value(k) + 1) / (count(*) FILTER (floored > 0) + 1)) AS idf
    FROM trials JOIN classes USING (trial, genre)
    WHERE NOT held_out
    GROUP BY trial, entity
    HAVING count(*) >= trial.min_df
    QUALIFY row_number() OVER (PARTITION BY trial ORDER BY sum(tf) DESC, entity) <= 262144
), model AS (
    SELECT trial, genre, entity, idf, coalesce(floored, 0) * idf + 1 AS smoothed,
           ln(smoothed / sum(smoothed) OVER (PARTITION BY trial, genre)) AS theta
    FROM terms JOIN classes USING (trial)
    LEFT JOIN (FROM trials WHERE NOT held_out) USING (trial, genre, entity)
), bags AS (
    SELECT trial, genre AS bag, entity, floored FROM trials WHERE held_out
), evidence AS (
    SELECT trial, bag, genre, sum(floored * idf * theta) AS total
    FROM bags JOIN model USING (trial, entity)
    WHERE floored > 0
    GROUP BY ALL
), shares AS (
    SELECT trial, avg((bag = genre)::INT) AS share
    FROM (
        SELECT DISTINCT ON (trial, bag) trial, bag, genre
        FROM (SELECT DISTINCT trial, bag FROM bags)
        JOIN classes USING (trial)
        LEFT JOIN evidence USING (trial, bag, genre)
        ORDER BY round(coalesce(total, 0), 6) DESC, genre
    )
    GROUP BY trial
)
SELECT *, row_number() OVER (
              PARTITION BY orientation ORDER BY round(accuracy, 9) DESC, min_tf, min_df
          ) = 1 AS is_best
FROM (
    SELECT trial.orientation, trial.min_tf, trial.min_df, coalesce(sum(share), 0) / 3 AS accuracy
    FROM (SELECT DISTINCT trial FROM trials)
    LEFT JOIN shares USING (trial)
    GROUP BY ALL
)
