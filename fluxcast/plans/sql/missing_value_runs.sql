WITH r AS (
  SELECT 'plant_sensors' AS table_name, plant_id, reading_id AS id, coalesce(try_strptime(recorded_at, '%Y-%m-%d %H:%M:%S'), try_strptime(recorded_at, '%d.%m.%Y %H:%M:%S')) AS ts,
         (gas_oxygen IS NULL OR liquid_nitrogen IS NULL OR liquid_oxygen IS NULL OR liquid_argon IS NULL OR cooling_water IS NULL OR power IS NULL) AS inc
  FROM (SELECT DISTINCT * FROM plant_sensors)
  UNION ALL
  SELECT 'plant_requests', plant_id, request_id, coalesce(try_strptime(recorded_at, '%Y-%m-%d %H:%M:%S'), try_strptime(recorded_at, '%d.%m.%Y %H:%M:%S')), (gas_oxygen IS NULL OR liquid_nitrogen IS NULL OR liquid_oxygen IS NULL OR liquid_argon IS NULL OR cooling_water IS NULL)
  FROM (SELECT DISTINCT * FROM plant_requests)
),
o AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, plant_id ORDER BY ts NULLS FIRST, id) AS p FROM r
),
i AS (
  SELECT *, p - row_number() OVER (PARTITION BY table_name, plant_id ORDER BY ts NULLS FIRST, id) AS grp
  FROM o WHERE inc
)
SELECT table_name, plant_id, arg_min(id, p) AS first_id, arg_max(id, p) AS last_id, count(*) AS rows,
       arg_min(ts, p) AS first_ts, arg_max(ts, p) AS last_ts
FROM i GROUP BY table_name, plant_id, grp
