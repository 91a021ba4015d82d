-- The classes of each orientation's model.
-- uses: bag_counts
SELECT orientation, genre, -ln(count(*) OVER (PARTITION BY orientation)) AS log_prior
FROM bag_counts
WHERE split = 'train'
GROUP BY orientation, genre
