-- uses: answered_files, lexicon_mentions
WITH by_service AS (
    SELECT file_path, trim(cleaned) AS entity, avg(sentiment::DOUBLE) AS service
    FROM answered_files JOIN named_entities ON kind = 'call' AND id = call_id
    GROUP BY ALL
), by_lexicon AS (
    SELECT file_path, entity, avg(sentiment::DOUBLE) AS lexicon FROM lexicon_mentions GROUP BY ALL
)
SELECT file_path, split, orientation, count(service) AS n_service, count(lexicon) AS n_lexicon,
       count(service - lexicon) AS n_shared, avg(abs(service - lexicon)) AS mean_gap,
       count(*) FILTER (round(service, 6) * round(lexicon, 6) < 0) AS n_opposed
FROM answered_files
LEFT JOIN (FROM by_service FULL JOIN by_lexicon USING (file_path, entity)) USING (file_path)
GROUP BY ALL
