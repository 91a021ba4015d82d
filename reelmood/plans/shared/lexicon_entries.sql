-- Profile entries from the review files as the lexicon annotates them.
-- uses: lexicon_mentions, listed_files, review_labels
SELECT split, orientation, genre, entity, count(*) AS num_sents, avg(sentiment::DOUBLE) AS avg_sent,
       count(*) * ln((count(DISTINCT genre) OVER (PARTITION BY split, orientation) + 1)
                     / (count(*) OVER (PARTITION BY split, orientation, entity) + 1)) AS tfidf
FROM lexicon_mentions
JOIN listed_files USING (file_path)
JOIN review_labels USING (split, orientation, review_id), unnest(genres) AS listed(genre)
GROUP BY split, orientation, genre, entity
QUALIFY round(abs(avg_sent), 9) > 0.3
