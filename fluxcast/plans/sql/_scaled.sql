-- uses: _training_rows
-- Standardized features of training (side train) and scoring (side score) rows.
WITH st AS (SELECT avg(gas_oxygen) AS m_gas_oxygen, CASE WHEN stddev_pop(gas_oxygen) = 0 OR stddev_pop(gas_oxygen) IS NULL THEN 1 ELSE stddev_pop(gas_oxygen) END AS s_gas_oxygen, avg(liquid_nitrogen) AS m_liquid_nitrogen, CASE WHEN stddev_pop(liquid_nitrogen) = 0 OR stddev_pop(liquid_nitrogen) IS NULL THEN 1 ELSE stddev_pop(liquid_nitrogen) END AS s_liquid_nitrogen, avg(liquid_oxygen) AS m_liquid_oxygen, CASE WHEN stddev_pop(liquid_oxygen) = 0 OR stddev_pop(liquid_oxygen) IS NULL THEN 1 ELSE stddev_pop(liquid_oxygen) END AS s_liquid_oxygen, avg(liquid_argon) AS m_liquid_argon, CASE WHEN stddev_pop(liquid_argon) = 0 OR stddev_pop(liquid_argon) IS NULL THEN 1 ELSE stddev_pop(liquid_argon) END AS s_liquid_argon, avg(cooling_water) AS m_cooling_water, CASE WHEN stddev_pop(cooling_water) = 0 OR stddev_pop(cooling_water) IS NULL THEN 1 ELSE stddev_pop(cooling_water) END AS s_cooling_water, avg(hour) AS m_hour, CASE WHEN stddev_pop(hour) = 0 OR stddev_pop(hour) IS NULL THEN 1 ELSE stddev_pop(hour) END AS s_hour, avg(dow) AS m_dow, CASE WHEN stddev_pop(dow) = 0 OR stddev_pop(dow) IS NULL THEN 1 ELSE stddev_pop(dow) END AS s_dow FROM _training_rows),
rq AS (SELECT request_id, coalesce(try_strptime(recorded_at, '%Y-%m-%d %H:%M:%S'), try_strptime(recorded_at, '%d.%m.%Y %H:%M:%S')) AS ts, gas_oxygen, CASE WHEN liquid_nitrogen < 0 THEN 0.0 WHEN liquid_nitrogen > 1.5 THEN 1.5 ELSE liquid_nitrogen END AS liquid_nitrogen, liquid_oxygen, liquid_argon, cooling_water, hour(coalesce(try_strptime(recorded_at, '%Y-%m-%d %H:%M:%S'), try_strptime(recorded_at, '%d.%m.%Y %H:%M:%S'))) AS hour, isodow(coalesce(try_strptime(recorded_at, '%Y-%m-%d %H:%M:%S'), try_strptime(recorded_at, '%d.%m.%Y %H:%M:%S'))) - 1 AS dow FROM plant_requests)
SELECT 'train' AS side, reading_id AS id, power, (gas_oxygen - m_gas_oxygen) / s_gas_oxygen AS gas_oxygen, (liquid_nitrogen - m_liquid_nitrogen) / s_liquid_nitrogen AS liquid_nitrogen, (liquid_oxygen - m_liquid_oxygen) / s_liquid_oxygen AS liquid_oxygen, (liquid_argon - m_liquid_argon) / s_liquid_argon AS liquid_argon, (cooling_water - m_cooling_water) / s_cooling_water AS cooling_water, (hour - m_hour) / s_hour AS hour, (dow - m_dow) / s_dow AS dow FROM _training_rows, st
UNION ALL
SELECT 'score', request_id, NULL, (gas_oxygen - m_gas_oxygen) / s_gas_oxygen, (liquid_nitrogen - m_liquid_nitrogen) / s_liquid_nitrogen, (liquid_oxygen - m_liquid_oxygen) / s_liquid_oxygen, (liquid_argon - m_liquid_argon) / s_liquid_argon, (cooling_water - m_cooling_water) / s_cooling_water, (hour - m_hour) / s_hour, (dow - m_dow) / s_dow FROM rq, st
