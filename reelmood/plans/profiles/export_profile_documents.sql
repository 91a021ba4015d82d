-- uses: entries
SELECT orientation, genre, entity, tfidf, avg_sent, std_sent, sent_hist FROM entries
