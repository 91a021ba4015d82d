-- uses: archive
SELECT split, orientation, genre,
       [len(list_filter(bins, lambda bin: bin = place)) FOR place IN range(20)] AS sent_hist,
       len(bins) - list_count(bins) AS n_outside
FROM (SELECT split, orientation, genre, list(bin) AS bins FROM archive GROUP BY ALL)
