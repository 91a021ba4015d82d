-- Every long word of a review file or a query text, with the sentiment of its sentence.
WITH texts AS (
    SELECT file_path, text_id, regexp_split_to_array(body, '[.!?\n]+') AS parts
    FROM (FROM review_files UNION ALL BY NAME FROM query_texts)
), sentences AS (
    SELECT file_path, text_id, generate_subscripts(parts, 1) AS sentence_no,
           string_split(regexp_replace(lower(unnest(parts)), '[^a-z ]', '', 'g'), ' ') AS words
    FROM texts
), scored AS (
    SELECT file_path, text_id, sentence_no, word_no, word,
           coalesce(avg(polarity) OVER sentence * sum(abs(polarity)) OVER sentence, 0) AS value
    FROM (SELECT *, unnest(words) AS word, generate_subscripts(words, 1) AS word_no FROM sentences)
    LEFT JOIN opinion_words USING (word)
    WINDOW sentence AS (PARTITION BY file_path, text_id, sentence_no)
)
SELECT file_path, text_id, (row_number() OVER text - 1)::INT AS pos,
       word AS entity, value::FLOAT AS sentiment
FROM scored
WHERE length(word) >= 5
WINDOW text AS (PARTITION BY file_path, text_id ORDER BY sentence_no, word_no)
