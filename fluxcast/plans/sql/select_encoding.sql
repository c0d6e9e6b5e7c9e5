-- uses: _encodings_all
WITH l AS (
  SELECT column_name, 'kfold' AS scheme, kfold AS v, volume FROM _encodings_all
  UNION ALL SELECT column_name, 'loo', loo, volume FROM _encodings_all
  UNION ALL SELECT column_name, 'smoothed', smoothed, volume FROM _encodings_all
  UNION ALL SELECT column_name, 'expanding', expanding, volume FROM _encodings_all
),
s AS (
  SELECT column_name, scheme,
         CASE WHEN count(*) >= 2 AND stddev_samp(v) > 0 AND stddev_samp(volume) > 0
              THEN covar_samp(v, volume) / (stddev_samp(v) * stddev_samp(volume)) END AS r
  FROM l GROUP BY column_name, scheme
)
SELECT column_name, scheme, r,
       row_number() OVER (PARTITION BY column_name ORDER BY r IS NULL, r DESC,
         CASE scheme WHEN 'kfold' THEN 0 WHEN 'loo' THEN 1 WHEN 'smoothed' THEN 2 ELSE 3 END) = 1 AS chosen
FROM s
