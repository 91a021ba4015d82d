-- uses: named_entities
SELECT raw_name, cleaned, lemma, via, trim(lemma) AS entity, count(*) AS n_mentions
FROM named_entities
WHERE kind = 'call'
GROUP BY ALL
