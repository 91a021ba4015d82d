-- uses: archive_stats
SELECT split, orientation, genre, list({entity: entity, n: num_sents} ORDER BY entity) AS entities,
       sum(num_sents)::BIGINT AS entity_count
FROM archive_stats
GROUP BY ALL
