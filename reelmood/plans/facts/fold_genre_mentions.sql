-- uses: review_labels
WITH flat AS (
    SELECT *, unnest(mentions) AS item, generate_subscripts(mentions, 1) AS place
    FROM (SELECT *, row_number() OVER () AS stored_row FROM annotated_reviews)
), per_review AS (
    SELECT split, orientation, review_id, item.entity AS entity,
           list_reduce(list(item.sentiment::DOUBLE ORDER BY place), lambda a, b: (a + b) / 2)
               AS value
    FROM flat
    GROUP BY split, orientation, review_id, stored_row, entity
)
SELECT split, orientation, genre, entity, count(*) AS n_values,
       list_reduce(list(value ORDER BY review_id, value), lambda a, b: (a + b) / 2) AS sentiment
FROM per_review
JOIN review_labels USING (split, orientation, review_id), unnest(genres) AS listed(genre)
GROUP BY split, orientation, genre, entity
