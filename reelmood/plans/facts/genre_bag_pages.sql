-- uses: archive_stats
SELECT split, orientation, genre, (place - 1) // 1000 AS page_no,
       list({entity: entity, n: num_sents} ORDER BY entity) AS entities,
       sum(num_sents)::BIGINT AS entity_count
FROM (SELECT *, row_number() OVER (PARTITION BY split, orientation, genre ORDER BY entity) AS place
      FROM archive_stats)
GROUP BY ALL
