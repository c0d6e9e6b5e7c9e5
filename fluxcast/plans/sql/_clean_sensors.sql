-- Clean labelled readings.
WITH t AS (
  SELECT reading_id, plant_id, coalesce(try_strptime(recorded_at, '%Y-%m-%d %H:%M:%S'), try_strptime(recorded_at, '%d.%m.%Y %H:%M:%S')) AS ts, gas_oxygen, liquid_nitrogen, liquid_oxygen, liquid_argon, cooling_water,
         TRY_CAST(trim(power) AS DOUBLE) AS power
  FROM (SELECT DISTINCT * FROM plant_sensors)
)
SELECT reading_id, plant_id, ts, gas_oxygen, liquid_nitrogen, liquid_oxygen, liquid_argon, cooling_water, power,
       CAST(hour(ts) AS INTEGER) AS hour, CAST(isodow(ts) - 1 AS INTEGER) AS dow
FROM t
WHERE ts IS NOT NULL AND power IS NOT NULL AND NOT isnan(power) AND gas_oxygen IS NOT NULL AND NOT isnan(gas_oxygen) AND liquid_nitrogen IS NOT NULL AND NOT isnan(liquid_nitrogen) AND liquid_oxygen IS NOT NULL AND NOT isnan(liquid_oxygen) AND liquid_argon IS NOT NULL AND NOT isnan(liquid_argon) AND cooling_water IS NOT NULL AND NOT isnan(cooling_water)
  AND gas_oxygen > 15000 AND liquid_nitrogen < 1.5 AND liquid_argon > 600
