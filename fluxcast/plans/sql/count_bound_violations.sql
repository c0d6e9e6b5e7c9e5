SELECT 'plant_sensors' AS table_name, 'gas_oxygen<=15000' AS rule, count(*) FILTER (WHERE gas_oxygen <= 15000) AS rows FROM plant_sensors
UNION ALL
SELECT 'plant_sensors' AS table_name, 'liquid_nitrogen>=1.5' AS rule, count(*) FILTER (WHERE liquid_nitrogen >= 1.5) AS rows FROM plant_sensors
UNION ALL
SELECT 'plant_sensors' AS table_name, 'liquid_nitrogen<0' AS rule, count(*) FILTER (WHERE liquid_nitrogen < 0) AS rows FROM plant_sensors
UNION ALL
SELECT 'plant_sensors' AS table_name, 'liquid_argon<=600' AS rule, count(*) FILTER (WHERE liquid_argon <= 600) AS rows FROM plant_sensors
UNION ALL
SELECT 'plant_requests' AS table_name, 'gas_oxygen<=15000' AS rule, count(*) FILTER (WHERE gas_oxygen <= 15000) AS rows FROM plant_requests
UNION ALL
SELECT 'plant_requests' AS table_name, 'liquid_nitrogen>=1.5' AS rule, count(*) FILTER (WHERE liquid_nitrogen >= 1.5) AS rows FROM plant_requests
UNION ALL
SELECT 'plant_requests' AS table_name, 'liquid_nitrogen<0' AS rule, count(*) FILTER (WHERE liquid_nitrogen < 0) AS rows FROM plant_requests
UNION ALL
SELECT 'plant_requests' AS table_name, 'liquid_argon<=600' AS rule, count(*) FILTER (WHERE liquid_argon <= 600) AS rows FROM plant_requests
