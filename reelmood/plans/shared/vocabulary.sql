-- Each orientation's most frequent training entities.
-- uses: bag_counts
SELECT orientation, entity,
       (row_number() OVER (PARTITION BY orientation ORDER BY sum(tf) DESC, entity) - 1)::INT
           AS vocab_index,
       sum(tf)::BIGINT AS total_count, count(*)::INT AS n_genres,
       ln((any_value(k) + 1) / (count(*) + 1)) AS idf
FROM (SELECT *, count(DISTINCT genre) OVER (PARTITION BY orientation) AS k
      FROM bag_counts WHERE split = 'train')
GROUP BY orientation, entity
QUALIFY vocab_index < 262144
