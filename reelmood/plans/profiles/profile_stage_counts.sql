-- uses: archive_stats, bag_counts
SELECT split, orientation, genre, 'mean_profile' AS stage, count(*) AS n_rows
FROM bag_counts
GROUP BY ALL
UNION ALL
SELECT split, orientation, genre,
       unnest(['facts', 'entity_stats', 'full_profile', 'weighted']),
       unnest([sum(num_sents)::BIGINT, count(*), count(*) FILTER (salient),
               count(*) FILTER (salient AND df < n_genres)])
FROM archive_stats
GROUP BY split, orientation, genre
