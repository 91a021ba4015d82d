-- Files with their first successful call among four, and its lemmatized mentions.
-- uses: files, tries, named_entities
SELECT files.*, call_id, coalesce(listed, []) AS mentions
FROM files
JOIN (
    SELECT file_path, min(call_id) AS call_id
    FROM tries
    WHERE outcome = 'ok' AND try_no <= 4
    GROUP BY file_path
) USING (file_path)
LEFT JOIN (
    SELECT id AS call_id, list({entity: lemma, sentiment: sentiment} ORDER BY place) AS listed
    FROM named_entities
    WHERE kind = 'call'
    GROUP BY id
) USING (call_id)
