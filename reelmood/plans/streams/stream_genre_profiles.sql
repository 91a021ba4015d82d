-- uses: archive_stats
SELECT split, orientation, genre, entity, num_sents, avg_sent, std_sent, sent_hist
FROM archive_stats
WHERE salient
