-- uses: jaccard_matches
SELECT query_id, orientation, genre, entity, tfidf, query_sent, similarity FROM jaccard_matches
