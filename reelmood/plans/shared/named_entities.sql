-- The named entities of successful calls and of query texts, cleaned and with their lemmas.
-- uses: tries
WITH answers AS (
    SELECT 'call' AS kind, call_id AS id, entities FROM tries WHERE outcome = 'ok'
    UNION ALL
    SELECT 'text', text_id, entities FROM query_texts
), named AS (
    SELECT kind, id, place, item.name AS raw_name,
           regexp_replace(lower(item.name), '[^a-z ]', '', 'g') AS cleaned,
           try_cast(item.sentiment.score AS DOUBLE)
               * try_cast(item.sentiment.magnitude AS DOUBLE) AS product
    FROM (SELECT kind, id, unnest(entities) AS item, generate_subscripts(entities, 1) AS place
          FROM answers)
    WHERE item.name IS NOT NULL
), by_rule AS (
    SELECT cleaned, arg_min(lemma, rule_no) AS lemma
    FROM (SELECT DISTINCT cleaned FROM named)
    JOIN noun_rules ON ends_with(cleaned, old_suffix)
    JOIN noun_index ON lemma = left(cleaned, length(cleaned) - length(old_suffix)) || new_suffix
    GROUP BY cleaned
)
SELECT kind, id, place, raw_name, cleaned,
       coalesce(noun_exceptions.lemma, by_rule.lemma, cleaned) AS lemma,
       CASE WHEN noun_exceptions.lemma IS NOT NULL THEN 'exception'
            WHEN by_rule.lemma IS NOT NULL THEN 'rule' ELSE 'none' END AS via,
       (CASE WHEN isfinite(product) THEN product ELSE 0 END)::FLOAT AS sentiment
FROM named
LEFT JOIN by_rule USING (cleaned)
LEFT JOIN noun_exceptions ON word_form = cleaned
