-- uses: _power_bins
WITH s AS (SELECT bin, power AS label, (SELECT avg(power) FROM _power_bins) AS prediction FROM _power_bins)
SELECT bin, count(*) AS rows, avg(label) AS mean_label, avg(prediction) AS mean_prediction,
       avg(prediction - label) AS bias, sqrt(avg((label - prediction) ^ 2)) AS rmse
FROM s GROUP BY bin
