-- uses: _positioned
SELECT plant_id, CAST(floor(position / 100) AS BIGINT) AS bucket, 'gas_oxygen' AS column_name, count(gas_oxygen) AS rows, min(gas_oxygen) AS min, avg(gas_oxygen) AS mean, max(gas_oxygen) AS max FROM _positioned GROUP BY plant_id, floor(position / 100)
UNION ALL
SELECT plant_id, CAST(floor(position / 100) AS BIGINT) AS bucket, 'liquid_nitrogen' AS column_name, count(liquid_nitrogen) AS rows, min(liquid_nitrogen) AS min, avg(liquid_nitrogen) AS mean, max(liquid_nitrogen) AS max FROM _positioned GROUP BY plant_id, floor(position / 100)
UNION ALL
SELECT plant_id, CAST(floor(position / 100) AS BIGINT) AS bucket, 'liquid_oxygen' AS column_name, count(liquid_oxygen) AS rows, min(liquid_oxygen) AS min, avg(liquid_oxygen) AS mean, max(liquid_oxygen) AS max FROM _positioned GROUP BY plant_id, floor(position / 100)
UNION ALL
SELECT plant_id, CAST(floor(position / 100) AS BIGINT) AS bucket, 'liquid_argon' AS column_name, count(liquid_argon) AS rows, min(liquid_argon) AS min, avg(liquid_argon) AS mean, max(liquid_argon) AS max FROM _positioned GROUP BY plant_id, floor(position / 100)
UNION ALL
SELECT plant_id, CAST(floor(position / 100) AS BIGINT) AS bucket, 'cooling_water' AS column_name, count(cooling_water) AS rows, min(cooling_water) AS min, avg(cooling_water) AS mean, max(cooling_water) AS max FROM _positioned GROUP BY plant_id, floor(position / 100)
UNION ALL
SELECT plant_id, CAST(floor(position / 100) AS BIGINT) AS bucket, 'power' AS column_name, count(power) AS rows, min(power) AS min, avg(power) AS mean, max(power) AS max FROM _positioned GROUP BY plant_id, floor(position / 100)
