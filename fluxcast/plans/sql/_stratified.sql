-- uses: _power_bins
WITH h AS (SELECT *, CAST(('0x' || substr(md5('2018:' || CAST(reading_id AS VARCHAR)), 1, 15)) AS BIGINT) AS h FROM _power_bins),
r AS (SELECT *, row_number() OVER (PARTITION BY bin ORDER BY h, reading_id) - 1 AS rk, count(*) OVER (PARTITION BY bin) AS n FROM h)
SELECT * EXCLUDE (h, rk, n), CASE WHEN rk < floor(0.7 * n + 0.5) THEN 'train' ELSE 'valid' END AS part FROM r
