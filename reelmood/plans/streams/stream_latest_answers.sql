-- uses: named_entities
SELECT file_path, call_id,
       coalesce(list({entity: cleaned, sentiment: sentiment} ORDER BY place)
                FILTER (id IS NOT NULL), []) AS mentions
FROM (SELECT file_path, max(call_id) AS call_id
      FROM annotator_calls WHERE outcome = 'ok' GROUP BY ALL)
LEFT JOIN named_entities ON kind = 'call' AND id = call_id
GROUP BY ALL
