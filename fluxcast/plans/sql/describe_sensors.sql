-- uses: _clean_sensors
SELECT 'gas_oxygen' AS column_name, count(gas_oxygen) AS count, avg(gas_oxygen) AS mean, stddev_samp(gas_oxygen) AS std, min(gas_oxygen) AS min, quantile_cont(gas_oxygen, 0.25) AS q1, quantile_cont(gas_oxygen, 0.5) AS median, quantile_cont(gas_oxygen, 0.75) AS q3, max(gas_oxygen) AS max FROM _clean_sensors
UNION ALL
SELECT 'liquid_nitrogen' AS column_name, count(liquid_nitrogen) AS count, avg(liquid_nitrogen) AS mean, stddev_samp(liquid_nitrogen) AS std, min(liquid_nitrogen) AS min, quantile_cont(liquid_nitrogen, 0.25) AS q1, quantile_cont(liquid_nitrogen, 0.5) AS median, quantile_cont(liquid_nitrogen, 0.75) AS q3, max(liquid_nitrogen) AS max FROM _clean_sensors
UNION ALL
SELECT 'liquid_oxygen' AS column_name, count(liquid_oxygen) AS count, avg(liquid_oxygen) AS mean, stddev_samp(liquid_oxygen) AS std, min(liquid_oxygen) AS min, quantile_cont(liquid_oxygen, 0.25) AS q1, quantile_cont(liquid_oxygen, 0.5) AS median, quantile_cont(liquid_oxygen, 0.75) AS q3, max(liquid_oxygen) AS max FROM _clean_sensors
UNION ALL
SELECT 'liquid_argon' AS column_name, count(liquid_argon) AS count, avg(liquid_argon) AS mean, stddev_samp(liquid_argon) AS std, min(liquid_argon) AS min, quantile_cont(liquid_argon, 0.25) AS q1, quantile_cont(liquid_argon, 0.5) AS median, quantile_cont(liquid_argon, 0.75) AS q3, max(liquid_argon) AS max FROM _clean_sensors
UNION ALL
SELECT 'cooling_water' AS column_name, count(cooling_water) AS count, avg(cooling_water) AS mean, stddev_samp(cooling_water) AS std, min(cooling_water) AS min, quantile_cont(cooling_water, 0.25) AS q1, quantile_cont(cooling_water, 0.5) AS median, quantile_cont(cooling_water, 0.75) AS q3, max(cooling_water) AS max FROM _clean_sensors
UNION ALL
SELECT 'power' AS column_name, count(power) AS count, avg(power) AS mean, stddev_samp(power) AS std, min(power) AS min, quantile_cont(power, 0.25) AS q1, quantile_cont(power, 0.5) AS median, quantile_cont(power, 0.75) AS q3, max(power) AS max FROM _clean_sensors
