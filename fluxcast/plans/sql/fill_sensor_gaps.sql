-- uses: prepare_sensor_requests
-- Each sensor by itself: its known values per plant and time, and the nearest of them on both sides.
WITH labelled AS (
  SELECT plant_id, coalesce(try_strptime(recorded_at, '%Y-%m-%d %H:%M:%S'), try_strptime(recorded_at, '%d.%m.%Y %H:%M:%S')) AS ts,
         CASE WHEN gas_oxygen > 15000 THEN gas_oxygen END AS gas_oxygen, CASE WHEN liquid_nitrogen < 1.5 THEN liquid_nitrogen END AS liquid_nitrogen,
         liquid_oxygen, CASE WHEN liquid_argon > 600 THEN liquid_argon END AS liquid_argon, cooling_water
  FROM (SELECT DISTINCT * FROM plant_sensors)
),
long_requests AS (UNPIVOT (SELECT * EXCLUDE (hour, dow) FROM prepare_sensor_requests)
                  ON gas_oxygen, liquid_nitrogen, liquid_oxygen, liquid_argon, cooling_water INTO NAME sensor VALUE value),
long_labelled AS (UNPIVOT labelled ON gas_oxygen, liquid_nitrogen, liquid_oxygen, liquid_argon, cooling_water INTO NAME sensor VALUE value),
known AS (
  SELECT plant_id, sensor, ts, avg(value) AS value
  FROM (SELECT plant_id, sensor, ts, value FROM long_requests UNION ALL SELECT plant_id, sensor, ts, value FROM long_labelled)
  WHERE ts IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2, 3
),
wanted AS (
  SELECT r.request_id, r.plant_id, r.ts, s.sensor
  FROM prepare_sensor_requests r CROSS JOIN (SELECT unnest(['gas_oxygen', 'liquid_nitrogen', 'liquid_oxygen', 'liquid_argon', 'cooling_water']) AS sensor) s
  LEFT JOIN long_requests l ON l.request_id = r.request_id AND l.sensor = s.sensor AND NOT isnan(l.value)
  WHERE l.request_id IS NULL
),
sides AS (
  SELECT w.*, b.ts AS b_ts, b.value AS b, a.ts AS a_ts, a.value AS a
  FROM wanted w ASOF LEFT JOIN known b ON b.plant_id = w.plant_id AND b.sensor = w.sensor AND w.ts >= b.ts
  ASOF LEFT JOIN known a ON a.plant_id = w.plant_id AND a.sensor = w.sensor AND w.ts <= a.ts
),
filled AS (
  SELECT request_id, sensor, CASE WHEN a_ts > b_ts THEN b + (a - b) * (epoch(ts) - epoch(b_ts)) / (epoch(a_ts) - epoch(b_ts)) ELSE coalesce(b, a) END AS value
  FROM sides
),
wide AS (
  SELECT request_id, max(value) FILTER (sensor = 'gas_oxygen') AS go, max(value) FILTER (sensor = 'liquid_nitrogen') AS ln,
         max(value) FILTER (sensor = 'liquid_oxygen') AS lo, max(value) FILTER (sensor = 'liquid_argon') AS la,
         max(value) FILTER (sensor = 'cooling_water') AS cw, list_sort(list(sensor)) AS filled
  FROM filled WHERE value IS NOT NULL GROUP BY 1
)
SELECT r.request_id, plant_id, ts, coalesce(go, gas_oxygen) AS gas_oxygen, coalesce(ln, liquid_nitrogen) AS liquid_nitrogen,
       coalesce(lo, liquid_oxygen) AS liquid_oxygen, coalesce(la, liquid_argon) AS liquid_argon, coalesce(cw, cooling_water) AS cooling_water,
       coalesce(filled, []) AS filled
FROM prepare_sensor_requests r LEFT JOIN wide w ON w.request_id = r.request_id
