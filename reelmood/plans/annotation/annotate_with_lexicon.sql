-- uses: lexicon_mentions
SELECT file_path, pos, entity, sentiment FROM lexicon_mentions WHERE file_path IS NOT NULL
