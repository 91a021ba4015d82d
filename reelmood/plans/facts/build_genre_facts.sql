-- uses: review_facts
SELECT split, orientation, review_id, genre, entity, sentiment FROM review_facts
