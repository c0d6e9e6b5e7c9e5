WITH t AS (SELECT gas_oxygen, liquid_nitrogen, liquid_oxygen, liquid_argon, cooling_water, TRY_CAST(trim(power) AS DOUBLE) AS power FROM (SELECT DISTINCT * FROM plant_sensors))
SELECT 'gas_oxygen' AS sensor, 'all' AS segment, count(*) AS rows, CASE WHEN count(*) >= 2 AND stddev_samp(gas_oxygen) > 0 AND stddev_samp(power) > 0 THEN covar_samp(gas_oxygen, power) / (stddev_samp(gas_oxygen) * stddev_samp(power)) END AS r FROM t WHERE gas_oxygen IS NOT NULL AND power IS NOT NULL AND (TRUE)
UNION ALL
SELECT 'gas_oxygen' AS sensor, 'in_bounds' AS segment, count(*) AS rows, CASE WHEN count(*) >= 2 AND stddev_samp(gas_oxygen) > 0 AND stddev_samp(power) > 0 THEN covar_samp(gas_oxygen, power) / (stddev_samp(gas_oxygen) * stddev_samp(power)) END AS r FROM t WHERE gas_oxygen IS NOT NULL AND power IS NOT NULL AND (gas_oxygen > 15000)
UNION ALL
SELECT 'gas_oxygen' AS sensor, 'out_of_bounds' AS segment, count(*) AS rows, CASE WHEN count(*) >= 2 AND stddev_samp(gas_oxygen) > 0 AND stddev_samp(power) > 0 THEN covar_samp(gas_oxygen, power) / (stddev_samp(gas_oxygen) * stddev_samp(power)) END AS r FROM t WHERE gas_oxygen IS NOT NULL AND power IS NOT NULL AND (NOT (gas_oxygen > 15000))
UNION ALL
SELECT 'liquid_nitrogen' AS sensor, 'all' AS segment, count(*) AS rows, CASE WHEN count(*) >= 2 AND stddev_samp(liquid_nitrogen) > 0 AND stddev_samp(power) > 0 THEN covar_samp(liquid_nitrogen, power) / (stddev_samp(liquid_nitrogen) * stddev_samp(power)) END AS r FROM t WHERE liquid_nitrogen IS NOT NULL AND power IS NOT NULL AND (TRUE)
UNION ALL
SELECT 'liquid_nitrogen' AS sensor, 'in_bounds' AS segment, count(*) AS rows, CASE WHEN count(*) >= 2 AND stddev_samp(liquid_nitrogen) > 0 AND stddev_samp(power) > 0 THEN covar_samp(liquid_nitrogen, power) / (stddev_samp(liquid_nitrogen) * stddev_samp(power)) END AS r FROM t WHERE liquid_nitrogen IS NOT NULL AND power IS NOT NULL AND (liquid_nitrogen < 1.5)
UNION ALL
SELECT 'liquid_nitrogen' AS sensor, 'out_of_bounds' AS segment, count(*) AS rows, CASE WHEN count(*) >= 2 AND stddev_samp(liquid_nitrogen) > 0 AND stddev_samp(power) > 0 THEN covar_samp(liquid_nitrogen, power) / (stddev_samp(liquid_nitrogen) * stddev_samp(power)) END AS r FROM t WHERE liquid_nitrogen IS NOT NULL AND power IS NOT NULL AND (NOT (liquid_nitrogen < 1.5))
UNION ALL
SELECT 'liquid_oxygen' AS sensor, 'all' AS segment, count(*) AS rows, CASE WHEN count(*) >= 2 AND stddev_samp(liquid_oxygen) > 0 AND stddev_samp(power) > 0 THEN covar_samp(liquid_oxygen, power) / (stddev_samp(liquid_oxygen) * stddev_samp(power)) END AS r FROM t WHERE liquid_oxygen IS NOT NULL AND power IS NOT NULL AND (TRUE)
UNION ALL
SELECT 'liquid_oxygen' AS sensor, 'in_bounds' AS segment, count(*) AS rows, CASE WHEN count(*) >= 2 AND stddev_samp(liquid_oxygen) > 0 AND stddev_samp(power) > 0 THEN covar_samp(liquid_oxygen, power) / (stddev_samp(liquid_oxygen) * stddev_samp(power)) END AS r FROM t WHERE liquid_oxygen IS NOT NULL AND power IS NOT NULL AND (TRUE)
UNION ALL
SELECT 'liquid_oxygen' AS sensor, 'out_of_bounds' AS segment, count(*) AS rows, CASE WHEN count(*) >= 2 AND stddev_samp(liquid_oxygen) > 0 AND stddev_samp(power) > 0 THEN covar_samp(liquid_oxygen, power) / (stddev_samp(liquid_oxygen) * stddev_samp(power)) END AS r FROM t WHERE liquid_oxygen IS NOT NULL AND power IS NOT NULL AND (NOT (TRUE))
UNION ALL
SELECT 'liquid_argon' AS sensor, 'all' AS segment, count(*) AS rows, CASE WHEN count(*) >= 2 AND stddev_samp(liquid_argon) > 0 AND stddev_samp(power) > 0 THEN covar_samp(liquid_argon, power) / (stddev_samp(liquid_argon) * stddev_samp(power)) END AS r FROM t WHERE liquid_argon IS NOT NULL AND power IS NOT NULL AND (TRUE)
UNION ALL
SELECT 'liquid_argon' AS sensor, 'in_bounds' AS segment, count(*) AS rows, CASE WHEN count(*) >= 2 AND stddev_samp(liquid_argon) > 0 AND stddev_samp(power) > 0 THEN covar_samp(liquid_argon, power) / (stddev_samp(liquid_argon) * stddev_samp(power)) END AS r FROM t WHERE liquid_argon IS NOT NULL AND power IS NOT NULL AND (liquid_argon > 600)
UNION ALL
SELECT 'liquid_argon' AS sensor, 'out_of_bounds' AS segment, count(*) AS rows, CASE WHEN count(*) >= 2 AND stddev_samp(liquid_argon) > 0 AND stddev_samp(power) > 0 THEN covar_samp(liquid_argon, power) / (stddev_samp(liquid_argon) * stddev_samp(power)) END AS r FROM t WHERE liquid_argon IS NOT NULL AND power IS NOT NULL AND (NOT (liquid_argon > 600))
UNION ALL
SELECT 'cooling_water' AS sensor, 'all' AS segment, count(*) AS rows, CASE WHEN count(*) >= 2 AND stddev_samp(cooling_water) > 0 AND stddev_samp(power) > 0 THEN covar_samp(cooling_water, power) / (stddev_samp(cooling_water) * stddev_samp(power)) END AS r FROM t WHERE cooling_water IS NOT NULL AND power IS NOT NULL AND (TRUE)
UNION ALL
SELECT 'cooling_water' AS sensor, 'in_bounds' AS segment, count(*) AS rows, CASE WHEN count(*) >= 2 AND stddev_samp(cooling_water) > 0 AND stddev_samp(power) > 0 THEN covar_samp(cooling_water, power) / (stddev_samp(cooling_water) * stddev_samp(power)) END AS r FROM t WHERE cooling_water IS NOT NULL AND power IS NOT NULL AND (TRUE)
UNION ALL
SELECT 'cooling_water' AS sensor, 'out_of_bounds' AS segment, count(*) AS rows, CASE WHEN count(*) >= 2 AND stddev_samp(cooling_water) > 0 AND stddev_samp(power) > 0 THEN covar_samp(cooling_water, power) / (stddev_samp(cooling_water) * stddev_samp(power)) END AS r FROM t WHERE cooling_water IS NOT NULL AND power IS NOT NULL AND (NOT (TRUE))
