-- The named entities of the query texts.
-- uses: named_entities
SELECT query_id, text_id, place, cleaned, lemma, sentiment
FROM query_texts
JOIN named_entities ON kind = 'text' AND id = text_id
