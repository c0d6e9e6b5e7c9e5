WITH sides AS (
  SELECT 'train' AS side, gas_oxygen, liquid_nitrogen, liquid_oxygen, liquid_argon, cooling_water FROM (SELECT DISTINCT * FROM plant_sensors)
  UNION ALL SELECT 'score', gas_oxygen, liquid_nitrogen, liquid_oxygen, liquid_argon, cooling_water FROM (SELECT DISTINCT * FROM plant_requests)
),
l AS (SELECT side, 'gas_oxygen' AS sensor, gas_oxygen AS x FROM sides WHERE gas_oxygen IS NOT NULL UNION ALL SELECT side, 'liquid_nitrogen' AS sensor, liquid_nitrogen AS x FROM sides WHERE liquid_nitrogen IS NOT NULL UNION ALL SELECT side, 'liquid_oxygen' AS sensor, liquid_oxygen AS x FROM sides WHERE liquid_oxygen IS NOT NULL UNION ALL SELECT side, 'liquid_argon' AS sensor, liquid_argon AS x FROM sides WHERE liquid_argon IS NOT NULL UNION ALL SELECT side, 'cooling_water' AS sensor, cooling_water AS x FROM sides WHERE cooling_water IS NOT NULL),
sp AS (SELECT sensor, min(x) AS lo, (max(x) - min(x)) / 30 AS w FROM l GROUP BY sensor),
tot AS (SELECT sensor, side, count(*) AS total FROM l GROUP BY ALL),
c AS (SELECT l.sensor, CASE WHEN sp.w > 0 THEN least(floor((l.x - sp.lo) / sp.w), 29) ELSE 0 END AS bin, l.side, count(*) AS rows
      FROM l JOIN sp ON sp.sensor = l.sensor GROUP BY ALL),
g AS (SELECT sp.sensor, sp.lo, sp.w, CAST(unnest(range(0, 30)) AS INTEGER) AS bin FROM sp)
SELECT g.sensor, g.bin, tot.side, g.lo + g.bin * g.w AS lo, g.lo + (g.bin + 1) * g.w AS hi,
       coalesce(c.rows, 0) AS rows, coalesce(c.rows, 0) / tot.total AS share
FROM g JOIN tot ON tot.sensor = g.sensor
LEFT JOIN c ON c.sensor = g.sensor AND c.bin = g.bin AND c.side = tot.side
