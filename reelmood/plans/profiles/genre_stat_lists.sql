-- uses: archive_stats
SELECT split, orientation, genre, count(*) AS n_entities,
       list({entity: entity, avg_sent: avg_sent, std_sent: std_sent} ORDER BY entity) AS stats
FROM archive_stats
WHERE salient
GROUP BY ALL
