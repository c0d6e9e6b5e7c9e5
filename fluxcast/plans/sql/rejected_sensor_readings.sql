-- Readings left out of the training table, with every reason in alphabetical order.
WITH r AS (
  SELECT *, coalesce(try_strptime(recorded_at, '%Y-%m-%d %H:%M:%S'), try_strptime(recorded_at, '%d.%m.%Y %H:%M:%S')) AS ts,
         TRY_CAST(trim(power) AS DOUBLE) AS number,
         coalesce(isnan(gas_oxygen), true) AS no_go, coalesce(isnan(liquid_nitrogen), true) AS no_ln, coalesce(isnan(liquid_oxygen), true) AS no_lo,
         coalesce(isnan(liquid_argon), true) AS no_la, coalesce(isnan(cooling_water), true) AS no_cw
  FROM (SELECT DISTINCT * FROM plant_sensors)
),
j AS (
  SELECT reading_id, plant_id, recorded_at, power, list_sort(list_distinct([
    CASE WHEN ts IS NULL THEN 'no time' END, CASE WHEN power IS NULL THEN 'no power' END,
    CASE WHEN power IS NOT NULL AND (number IS NULL OR isnan(number)) THEN 'power not a number' END,
    CASE WHEN no_go THEN 'no gas_oxygen' WHEN gas_oxygen <= 15000 THEN 'gas_oxygen out of bounds' END,
    CASE WHEN no_ln THEN 'no liquid_nitrogen' WHEN liquid_nitrogen >= 1.5 THEN 'liquid_nitrogen out of bounds' END,
    CASE WHEN no_la THEN 'no liquid_argon' WHEN liquid_argon <= 600 THEN 'liquid_argon out of bounds' END,
    CASE WHEN no_lo THEN 'no liquid_oxygen' END, CASE WHEN no_cw THEN 'no cooling_water' END])) AS reasons
  FROM r
)
SELECT * FROM j WHERE len(reasons) > 0
