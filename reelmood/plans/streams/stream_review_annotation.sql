-- uses: files, lexicon_mentions
SELECT file_path, split, orientation, review_id,
       coalesce(list({entity: entity, sentiment: sentiment} ORDER BY pos)
                FILTER (pos IS NOT NULL), []) AS mentions
FROM files
LEFT JOIN lexicon_mentions USING (file_path)
GROUP BY ALL
