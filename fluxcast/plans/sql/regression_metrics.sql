-- uses: _clean_sensors
WITH s AS (SELECT plant_id AS grp, power AS label, (SELECT avg(power) FROM _clean_sensors) AS prediction FROM _clean_sensors),
m AS (
  SELECT grp, count(*) AS rows, avg((label - prediction) ^ 2) AS mse, var_pop(label) AS v FROM s WHERE grp IS NOT NULL GROUP BY grp
  UNION ALL SELECT NULL, count(*), avg((label - prediction) ^ 2), var_pop(label) FROM s
)
SELECT grp, rows, sqrt(mse) AS rmse, CASE WHEN v > 0 THEN 1 - mse / v END AS r2 FROM m
