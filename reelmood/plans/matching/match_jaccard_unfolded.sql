-- uses: query_entities, entries
SELECT query_id, orientation, genre, entity, n_query, num_sents AS n_profile,
       (1 + list_sum([least(sent_hist[bin], query_hist[bin]) FOR bin IN range(1, 21)]))
           / (1 + list_sum([greatest(sent_hist[bin], query_hist[bin]) FOR bin IN range(1, 21)]))
           AS similarity
FROM query_entities
JOIN entries USING (entity)
