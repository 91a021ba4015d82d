-- uses: film_entities
SELECT film_id, entity, row_number() OVER profile::INT AS rank,
       num_sents, num_sents * idf AS tfidf, avg_sent, std_sent
FROM film_entities
WHERE round(abs(avg_sent), 9) > 0.3
WINDOW profile AS (PARTITION BY film_id ORDER BY round(num_sents * idf, 6) DESC, entity)
QUALIFY rank <= 10
