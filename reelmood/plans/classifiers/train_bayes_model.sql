-- uses: likelihoods
SELECT orientation, genre, entity, idf, theta, ln(1 / smoothed_total) AS theta_absent, log_prior
FROM likelihoods
WHERE tf IS NOT NULL
