SELECT split, orientation, row_number() OVER corpus::INT AS rank,
       review_id, genre, entity, sentiment
FROM genre_mentions
WINDOW corpus AS (
    PARTITION BY split, orientation ORDER BY sentiment DESC, review_id, entity, genre NULLS LAST)
QUALIFY rank <= 20
