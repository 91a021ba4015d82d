-- uses: lexicon_entries
SELECT split, orientation, genre, entity, row_number() OVER profile::INT AS rank,
       num_sents, tfidf, avg_sent
FROM lexicon_entries
WINDOW profile AS (PARTITION BY split, orientation, genre ORDER BY round(tfidf, 6) DESC, entity)
QUALIFY rank <= 10
