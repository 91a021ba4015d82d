-- uses: vocabulary
SELECT orientation, entity, vocab_index, total_count, n_genres, idf FROM vocabulary
