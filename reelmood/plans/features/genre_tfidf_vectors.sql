-- uses: vocabulary
SELECT split, orientation, genre,
       (SELECT count(*) FROM vocabulary WHERE orientation = bag_counts.orientation)::INT
           AS vector_size,
       coalesce(list(vocab_index ORDER BY vocab_index) FILTER (idf IS NOT NULL), []) AS indices,
       coalesce(list(tf ORDER BY vocab_index) FILTER (idf IS NOT NULL), []) AS tf,
       coalesce(list(tf * idf ORDER BY vocab_index) FILTER (idf IS NOT NULL), []) AS tfidf
FROM bag_counts
LEFT JOIN vocabulary USING (orientation, entity)
GROUP BY split, orientation, genre
