-- The labels of both formats, decoded. `names` is null for an unreadable payload.
-- Covers lists of up to 31 names of up to 31 letters.
-- uses: label_lines
WITH dumps AS (
    SELECT 'base64' AS origin, split, orientation, NULL::BIGINT AS line_offset,
           row_index AS review_id, film_id AS film_text, genre_payload AS payload,
           try(from_base64(regexp_extract(payload, '^b''(.*)''$', 1)))::VARCHAR AS dump
    FROM label_rows
    UNION ALL
    SELECT 'escaped', split, orientation, line_offset, data[2]::BIGINT, data[3], data[4],
           regexp_extract(data[4], '^b''(.*)''$', 1)
               .replace('\t', '\x09').replace('\n', '\x0a').replace('\r', '\x0d')
    FROM label_lines
    WHERE verdict = 'ok'
), decoded AS (
    SELECT *, 'X\\x..(?:\\x00){3}([A-Za-z -]*)q\\x..' AS item,
           CASE WHEN regexp_full_match(
                    dump, '\\x80\\x0[23]\]q\\x00(|' || item || 'a|\((' || item || '){2,}e)\.')
                THEN regexp_extract_all(dump, item, 1) END AS names
    FROM dumps
)
SELECT origin, split, orientation, line_offset, review_id, names,
       CASE WHEN regexp_full_match(film_text, '[0-9]{1,9}') THEN film_text::INT END AS film_id,
       CASE WHEN payload IS NULL THEN 'missing' WHEN names IS NULL THEN 'unreadable'
            WHEN len(names) = 0 THEN 'empty' ELSE 'ok' END AS payload_state,
       CASE WHEN len(names) > 0 THEN names ELSE ['NA'] END AS genres
FROM decoded
