WITH grouped AS (
    SELECT split, orientation, review_id,
           [list_filter(mentions, lambda item: item.entity = name)
            FOR name IN list_sort(list_distinct([item.entity FOR item IN mentions]))] AS runs
    FROM annotated_reviews
)
SELECT split, orientation, review_id, flatten(runs) AS sorted_mentions,
       [{entity: run[1].entity,
         sentiment: list_reduce([item.sentiment::DOUBLE FOR item IN run], lambda a, b: (a + b) / 2)}
        FOR run IN runs] AS folded
FROM grouped
