-- The entries of the training profiles.
-- uses: archive_stats
SELECT * FROM archive_stats WHERE split = 'train' AND salient
