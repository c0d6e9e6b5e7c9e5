SELECT 'demand_history' AS table_name, 'customer_id' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) - count(customer_id) AS nulls, count(DISTINCT customer_id) AS distinct_values FROM demand_history
UNION ALL
SELECT 'demand_history' AS table_name, 'gas' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(gas) AS nulls, count(DISTINCT gas) AS distinct_values FROM demand_history
UNION ALL
SELECT 'demand_history' AS table_name, 'market_domain' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(market_domain) AS nulls, count(DISTINCT market_domain) AS distinct_values FROM demand_history
UNION ALL
SELECT 'demand_history' AS table_name, 'sales_cr' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(sales_cr) AS nulls, count(DISTINCT sales_cr) AS distinct_values FROM demand_history
UNION ALL
SELECT 'demand_history' AS table_name, 'zip_code' AS column_name, 'int' AS data_type, count(*) AS rows, count(*) - count(zip_code) AS nulls, count(DISTINCT zip_code) AS distinct_values FROM demand_history
UNION ALL
SELECT 'demand_history' AS table_name, 'year' AS column_name, 'int' AS data_type, count(*) AS rows, count(*) - count(year) AS nulls, count(DISTINCT year) AS distinct_values FROM demand_history
UNION ALL
SELECT 'demand_history' AS table_name, 'month' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(month) AS nulls, count(DISTINCT month) AS distinct_values FROM demand_history
UNION ALL
SELECT 'demand_history' AS table_name, 'volume' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(volume) AS nulls, count(DISTINCT volume) AS distinct_values FROM demand_history
UNION ALL
SELECT 'demand_requests' AS table_name, 'request_id' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) - count(request_id) AS nulls, count(DISTINCT request_id) AS distinct_values FROM demand_requests
UNION ALL
SELECT 'demand_requests' AS table_name, 'customer_id' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) - count(customer_id) AS nulls, count(DISTINCT customer_id) AS distinct_values FROM demand_requests
UNION ALL
SELECT 'demand_requests' AS table_name, 'gas' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(gas) AS nulls, count(DISTINCT gas) AS distinct_values FROM demand_requests
UNION ALL
SELECT 'demand_requests' AS table_name, 'market_domain' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(market_domain) AS nulls, count(DISTINCT market_domain) AS distinct_values FROM demand_requests
UNION ALL
SELECT 'demand_requests' AS table_name, 'sales_cr' AS column_name, 'double' AS data_type, count(*) AS rows, count(*) - count(CASE WHEN NOT isnan(sales_cr) THEN sales_cr END) AS nulls, count(DISTINCT CASE WHEN NOT isnan(sales_cr) THEN sales_cr END) AS distinct_values FROM demand_requests
UNION ALL
SELECT 'demand_requests' AS table_name, 'zip_code' AS column_name, 'int' AS data_type, count(*) AS rows, count(*) - count(zip_code) AS nulls, count(DISTINCT zip_code) AS distinct_values FROM demand_requests
UNION ALL
SELECT 'demand_requests' AS table_name, 'year' AS column_name, 'int' AS data_type, count(*) AS rows, count(*) - count(year) AS nulls, count(DISTINCT year) AS distinct_values FROM demand_requests
UNION ALL
SELECT 'demand_requests' AS table_name, 'month' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(month) AS nulls, count(DISTINCT month) AS distinct_values FROM demand_requests
UNION ALL
SELECT 'plant_sensors' AS table_name, 'reading_id' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) - count(reading_id) AS nulls, count(DISTINCT reading_id) AS distinct_values FROM plant_sensors
UNION ALL
SELECT 'plant_sensors' AS table_name, 'plant_id' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(plant_id) AS nulls, count(DISTINCT plant_id) AS distinct_values FROM plant_sensors
UNION ALL
SELECT 'plant_sensors' AS table_name, 'recorded_at' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(recorded_at) AS nulls, count(DISTINCT recorded_at) AS distinct_values FROM plant_sensors
UNION ALL
SELECT 'plant_sensors' AS table_name, 'gas_oxygen' AS column_name, 'double' AS data_type, count(*) AS rows, count(*) - count(CASE WHEN NOT isnan(gas_oxygen) THEN gas_oxygen END) AS nulls, count(DISTINCT CASE WHEN NOT isnan(gas_oxygen) THEN gas_oxygen END) AS distinct_values FROM plant_sensors
UNION ALL
SELECT 'plant_sensors' AS table_name, 'liquid_nitrogen' AS column_name, 'double' AS data_type, count(*) AS rows, count(*) - count(CASE WHEN NOT isnan(liquid_nitrogen) THEN liquid_nitrogen END) AS nulls, count(DISTINCT CASE WHEN NOT isnan(liquid_nitrogen) THEN liquid_nitrogen END) AS distinct_values FROM plant_sensors
UNION ALL
SELECT 'plant_sensors' AS table_name, 'liquid_oxygen' AS column_name, 'double' AS data_type, count(*) AS rows, count(*) - count(CASE WHEN NOT isnan(liquid_oxygen) THEN liquid_oxygen END) AS nulls, count(DISTINCT CASE WHEN NOT isnan(liquid_oxygen) THEN liquid_oxygen END) AS distinct_values FROM plant_sensors
UNION ALL
SELECT 'plant_sensors' AS table_name, 'liquid_argon' AS column_name, 'double' AS data_type, count(*) AS rows, count(*) - count(CASE WHEN NOT isnan(liquid_argon) THEN liquid_argon END) AS nulls, count(DISTINCT CASE WHEN NOT isnan(liquid_argon) THEN liquid_argon END) AS distinct_values FROM plant_sensors
UNION ALL
SELECT 'plant_sensors' AS table_name, 'cooling_water' AS column_name, 'double' AS data_type, count(*) AS rows, count(*) - count(CASE WHEN NOT isnan(cooling_water) THEN cooling_water END) AS nulls, count(DISTINCT CASE WHEN NOT isnan(cooling_water) THEN cooling_water END) AS distinct_values FROM plant_sensors
UNION ALL
SELECT 'plant_sensors' AS table_name, 'power' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(power) AS nulls, count(DISTINCT power) AS distinct_values FROM plant_sensors
UNION ALL
SELECT 'plant_requests' AS table_name, 'request_id' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) - count(request_id) AS nulls, count(DISTINCT request_id) AS distinct_values FROM plant_requests
UNION ALL
SELECT 'plant_requests' AS table_name, 'plant_id' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(plant_id) AS nulls, count(DISTINCT plant_id) AS distinct_values FROM plant_requests
UNION ALL
SELECT 'plant_requests' AS table_name, 'recorded_at' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(recorded_at) AS nulls, count(DISTINCT recorded_at) AS distinct_values FROM plant_requests
UNION ALL
SELECT 'plant_requests' AS table_name, 'gas_oxygen' AS column_name, 'double' AS data_type, count(*) AS rows, count(*) - count(CASE WHEN NOT isnan(gas_oxygen) THEN gas_oxygen END) AS nulls, count(DISTINCT CASE WHEN NOT isnan(gas_oxygen) THEN gas_oxygen END) AS distinct_values FROM plant_requests
UNION ALL
SELECT 'plant_requests' AS table_name, 'liquid_nitrogen' AS column_name, 'double' AS data_type, count(*) AS rows, count(*) - count(CASE WHEN NOT isnan(liquid_nitrogen) THEN liquid_nitrogen END) AS nulls, count(DISTINCT CASE WHEN NOT isnan(liquid_nitrogen) THEN liquid_nitrogen END) AS distinct_values FROM plant_requests
UNION ALL
SELECT 'plant_requests' AS table_name, 'liquid_oxygen' AS column_name, 'double' AS data_type, count(*) AS rows, count(*) - count(CASE WHEN NOT isnan(liquid_oxygen) THEN liquid_oxygen END) AS nulls, count(DISTINCT CASE WHEN NOT isnan(liquid_oxygen) THEN liquid_oxygen END) AS distinct_values FROM plant_requests
UNION ALL
SELECT 'plant_requests' AS table_name, 'liquid_argon' AS column_name, 'double' AS data_type, count(*) AS rows, count(*) - count(CASE WHEN NOT isnan(liquid_argon) THEN liquid_argon END) AS nulls, count(DISTINCT CASE WHEN NOT isnan(liquid_argon) THEN liquid_argon END) AS distinct_values FROM plant_requests
UNION ALL
SELECT 'plant_requests' AS table_name, 'cooling_water' AS column_name, 'double' AS data_type, count(*) AS rows, count(*) - count(CASE WHEN NOT isnan(cooling_water) THEN cooling_water END) AS nulls, count(DISTINCT CASE WHEN NOT isnan(cooling_water) THEN cooling_water END) AS distinct_values FROM plant_requests
