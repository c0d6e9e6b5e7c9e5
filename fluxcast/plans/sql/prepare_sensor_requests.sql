SELECT request_id, plant_id, coalesce(try_strptime(recorded_at, '%Y-%m-%d %H:%M:%S'), try_strptime(recorded_at, '%d.%m.%Y %H:%M:%S')) AS ts, gas_oxygen,
       CASE WHEN liquid_nitrogen < 0 THEN 0.0 WHEN liquid_nitrogen > 1.5 THEN 1.5 ELSE liquid_nitrogen END AS liquid_nitrogen,
       liquid_oxygen, liquid_argon, cooling_water,
       CAST(hour(coalesce(try_strptime(recorded_at, '%Y-%m-%d %H:%M:%S'), try_strptime(recorded_at, '%d.%m.%Y %H:%M:%S'))) AS INTEGER) AS hour, CAST(isodow(coalesce(try_strptime(recorded_at, '%Y-%m-%d %H:%M:%S'), try_strptime(recorded_at, '%d.%m.%Y %H:%M:%S'))) - 1 AS INTEGER) AS dow
FROM plant_requests
