-- The archived facts that have a genre, with trimmed entities and their histogram bins.
SELECT * REPLACE (trim(entity) AS entity),
       CASE WHEN sentiment BETWEEN -5 AND 5 THEN least(floor(2 * sentiment) + 10, 19) END AS bin
FROM genre_mentions
WHERE genre IS NOT NULL
