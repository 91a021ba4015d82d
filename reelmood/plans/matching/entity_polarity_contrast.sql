-- uses: entries
SELECT genre, entity, pos.num_sents AS n_pos, neg.num_sents AS n_neg,
       pos.avg_sent AS pos_avg, neg.avg_sent AS neg_avg, pos_avg - neg_avg AS gap,
       (1 + list_sum([least(pos.sent_hist[bin], neg.sent_hist[bin]) FOR bin IN range(1, 21)]))
           / (1 + list_sum([greatest(pos.sent_hist[bin], neg.sent_hist[bin])
                            FOR bin IN range(1, 21)]))
           AS jaccard,
       row_number() OVER (PARTITION BY genre ORDER BY round(abs(gap), 6) DESC, entity) AS rank
FROM entries AS pos
JOIN entries AS neg USING (genre, entity)
WHERE pos.orientation = 'pos' AND neg.orientation = 'neg'
