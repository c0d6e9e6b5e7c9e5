-- uses: _clean_sensors
SELECT 'gas_oxygen' AS a, 'gas_oxygen' AS b, CASE WHEN count(*) FILTER (WHERE gas_oxygen IS NOT NULL AND gas_oxygen IS NOT NULL) >= 2 AND stddev_samp(gas_oxygen) FILTER (WHERE gas_oxygen IS NOT NULL) > 0 AND stddev_samp(gas_oxygen) FILTER (WHERE gas_oxygen IS NOT NULL) > 0 THEN covar_samp(gas_oxygen, gas_oxygen) / (stddev_samp(gas_oxygen) FILTER (WHERE gas_oxygen IS NOT NULL) * stddev_samp(gas_oxygen) FILTER (WHERE gas_oxygen IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'gas_oxygen' AS a, 'liquid_nitrogen' AS b, CASE WHEN count(*) FILTER (WHERE gas_oxygen IS NOT NULL AND liquid_nitrogen IS NOT NULL) >= 2 AND stddev_samp(gas_oxygen) FILTER (WHERE liquid_nitrogen IS NOT NULL) > 0 AND stddev_samp(liquid_nitrogen) FILTER (WHERE gas_oxygen IS NOT NULL) > 0 THEN covar_samp(gas_oxygen, liquid_nitrogen) / (stddev_samp(gas_oxygen) FILTER (WHERE liquid_nitrogen IS NOT NULL) * stddev_samp(liquid_nitrogen) FILTER (WHERE gas_oxygen IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'gas_oxygen' AS a, 'liquid_oxygen' AS b, CASE WHEN count(*) FILTER (WHERE gas_oxygen IS NOT NULL AND liquid_oxygen IS NOT NULL) >= 2 AND stddev_samp(gas_oxygen) FILTER (WHERE liquid_oxygen IS NOT NULL) > 0 AND stddev_samp(liquid_oxygen) FILTER (WHERE gas_oxygen IS NOT NULL) > 0 THEN covar_samp(gas_oxygen, liquid_oxygen) / (stddev_samp(gas_oxygen) FILTER (WHERE liquid_oxygen IS NOT NULL) * stddev_samp(liquid_oxygen) FILTER (WHERE gas_oxygen IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'gas_oxygen' AS a, 'liquid_argon' AS b, CASE WHEN count(*) FILTER (WHERE gas_oxygen IS NOT NULL AND liquid_argon IS NOT NULL) >= 2 AND stddev_samp(gas_oxygen) FILTER (WHERE liquid_argon IS NOT NULL) > 0 AND stddev_samp(liquid_argon) FILTER (WHERE gas_oxygen IS NOT NULL) > 0 THEN covar_samp(gas_oxygen, liquid_argon) / (stddev_samp(gas_oxygen) FILTER (WHERE liquid_argon IS NOT NULL) * stddev_samp(liquid_argon) FILTER (WHERE gas_oxygen IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'gas_oxygen' AS a, 'cooling_water' AS b, CASE WHEN count(*) FILTER (WHERE gas_oxygen IS NOT NULL AND cooling_water IS NOT NULL) >= 2 AND stddev_samp(gas_oxygen) FILTER (WHERE cooling_water IS NOT NULL) > 0 AND stddev_samp(cooling_water) FILTER (WHERE gas_oxygen IS NOT NULL) > 0 THEN covar_samp(gas_oxygen, cooling_water) / (stddev_samp(gas_oxygen) FILTER (WHERE cooling_water IS NOT NULL) * stddev_samp(cooling_water) FILTER (WHERE gas_oxygen IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'gas_oxygen' AS a, 'power' AS b, CASE WHEN count(*) FILTER (WHERE gas_oxygen IS NOT NULL AND power IS NOT NULL) >= 2 AND stddev_samp(gas_oxygen) FILTER (WHERE power IS NOT NULL) > 0 AND stddev_samp(power) FILTER (WHERE gas_oxygen IS NOT NULL) > 0 THEN covar_samp(gas_oxygen, power) / (stddev_samp(gas_oxygen) FILTER (WHERE power IS NOT NULL) * stddev_samp(power) FILTER (WHERE gas_oxygen IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'gas_oxygen' AS a, 'hour' AS b, CASE WHEN count(*) FILTER (WHERE gas_oxygen IS NOT NULL AND hour IS NOT NULL) >= 2 AND stddev_samp(gas_oxygen) FILTER (WHERE hour IS NOT NULL) > 0 AND stddev_samp(hour) FILTER (WHERE gas_oxygen IS NOT NULL) > 0 THEN covar_samp(gas_oxygen, hour) / (stddev_samp(gas_oxygen) FILTER (WHERE hour IS NOT NULL) * stddev_samp(hour) FILTER (WHERE gas_oxygen IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'gas_oxygen' AS a, 'dow' AS b, CASE WHEN count(*) FILTER (WHERE gas_oxygen IS NOT NULL AND dow IS NOT NULL) >= 2 AND stddev_samp(gas_oxygen) FILTER (WHERE dow IS NOT NULL) > 0 AND stddev_samp(dow) FILTER (WHERE gas_oxygen IS NOT NULL) > 0 THEN covar_samp(gas_oxygen, dow) / (stddev_samp(gas_oxygen) FILTER (WHERE dow IS NOT NULL) * stddev_samp(dow) FILTER (WHERE gas_oxygen IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'liquid_nitrogen' AS a, 'gas_oxygen' AS b, CASE WHEN count(*) FILTER (WHERE liquid_nitrogen IS NOT NULL AND gas_oxygen IS NOT NULL) >= 2 AND stddev_samp(liquid_nitrogen) FILTER (WHERE gas_oxygen IS NOT NULL) > 0 AND stddev_samp(gas_oxygen) FILTER (WHERE liquid_nitrogen IS NOT NULL) > 0 THEN covar_samp(liquid_nitrogen, gas_oxygen) / (stddev_samp(liquid_nitrogen) FILTER (WHERE gas_oxygen IS NOT NULL) * stddev_samp(gas_oxygen) FILTER (WHERE liquid_nitrogen IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'liquid_nitrogen' AS a, 'liquid_nitrogen' AS b, CASE WHEN count(*) FILTER (WHERE liquid_nitrogen IS NOT NULL AND liquid_nitrogen IS NOT NULL) >= 2 AND stddev_samp(liquid_nitrogen) FILTER (WHERE liquid_nitrogen IS NOT NULL) > 0 AND stddev_samp(liquid_nitrogen) FILTER (WHERE liquid_nitrogen IS NOT NULL) > 0 THEN covar_samp(liquid_nitrogen, liquid_nitrogen) / (stddev_samp(liquid_nitrogen) FILTER (WHERE liquid_nitrogen IS NOT NULL) * stddev_samp(liquid_nitrogen) FILTER (WHERE liquid_nitrogen IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'liquid_nitrogen' AS a, 'liquid_oxygen' AS b, CASE WHEN count(*) FILTER (WHERE liquid_nitrogen IS NOT NULL AND liquid_oxygen IS NOT NULL) >= 2 AND stddev_samp(liquid_nitrogen) FILTER (WHERE liquid_oxygen IS NOT NULL) > 0 AND stddev_samp(liquid_oxygen) FILTER (WHERE liquid_nitrogen IS NOT NULL) > 0 THEN covar_samp(liquid_nitrogen, liquid_oxygen) / (stddev_samp(liquid_nitrogen) FILTER (WHERE liquid_oxygen IS NOT NULL) * stddev_samp(liquid_oxygen) FILTER (WHERE liquid_nitrogen IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'liquid_nitrogen' AS a, 'liquid_argon' AS b, CASE WHEN count(*) FILTER (WHERE liquid_nitrogen IS NOT NULL AND liquid_argon IS NOT NULL) >= 2 AND stddev_samp(liquid_nitrogen) FILTER (WHERE liquid_argon IS NOT NULL) > 0 AND stddev_samp(liquid_argon) FILTER (WHERE liquid_nitrogen IS NOT NULL) > 0 THEN covar_samp(liquid_nitrogen, liquid_argon) / (stddev_samp(liquid_nitrogen) FILTER (WHERE liquid_argon IS NOT NULL) * stddev_samp(liquid_argon) FILTER (WHERE liquid_nitrogen IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'liquid_nitrogen' AS a, 'cooling_water' AS b, CASE WHEN count(*) FILTER (WHERE liquid_nitrogen IS NOT NULL AND cooling_water IS NOT NULL) >= 2 AND stddev_samp(liquid_nitrogen) FILTER (WHERE cooling_water IS NOT NULL) > 0 AND stddev_samp(cooling_water) FILTER (WHERE liquid_nitrogen IS NOT NULL) > 0 THEN covar_samp(liquid_nitrogen, cooling_water) / (stddev_samp(liquid_nitrogen) FILTER (WHERE cooling_water IS NOT NULL) * stddev_samp(cooling_water) FILTER (WHERE liquid_nitrogen IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'liquid_nitrogen' AS a, 'power' AS b, CASE WHEN count(*) FILTER (WHERE liquid_nitrogen IS NOT NULL AND power IS NOT NULL) >= 2 AND stddev_samp(liquid_nitrogen) FILTER (WHERE power IS NOT NULL) > 0 AND stddev_samp(power) FILTER (WHERE liquid_nitrogen IS NOT NULL) > 0 THEN covar_samp(liquid_nitrogen, power) / (stddev_samp(liquid_nitrogen) FILTER (WHERE power IS NOT NULL) * stddev_samp(power) FILTER (WHERE liquid_nitrogen IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'liquid_nitrogen' AS a, 'hour' AS b, CASE WHEN count(*) FILTER (WHERE liquid_nitrogen IS NOT NULL AND hour IS NOT NULL) >= 2 AND stddev_samp(liquid_nitrogen) FILTER (WHERE hour IS NOT NULL) > 0 AND stddev_samp(hour) FILTER (WHERE liquid_nitrogen IS NOT NULL) > 0 THEN covar_samp(liquid_nitrogen, hour) / (stddev_samp(liquid_nitrogen) FILTER (WHERE hour IS NOT NULL) * stddev_samp(hour) FILTER (WHERE liquid_nitrogen IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'liquid_nitrogen' AS a, 'dow' AS b, CASE WHEN count(*) FILTER (WHERE liquid_nitrogen IS NOT NULL AND dow IS NOT NULL) >= 2 AND stddev_samp(liquid_nitrogen) FILTER (WHERE dow IS NOT NULL) > 0 AND stddev_samp(dow) FILTER (WHERE liquid_nitrogen IS NOT NULL) > 0 THEN covar_samp(liquid_nitrogen, dow) / (stddev_samp(liquid_nitrogen) FILTER (WHERE dow IS NOT NULL) * stddev_samp(dow) FILTER (WHERE liquid_nitrogen IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'liquid_oxygen' AS a, 'gas_oxygen' AS b, CASE WHEN count(*) FILTER (WHERE liquid_oxygen IS NOT NULL AND gas_oxygen IS NOT NULL) >= 2 AND stddev_samp(liquid_oxygen) FILTER (WHERE gas_oxygen IS NOT NULL) > 0 AND stddev_samp(gas_oxygen) FILTER (WHERE liquid_oxygen IS NOT NULL) > 0 THEN covar_samp(liquid_oxygen, gas_oxygen) / (stddev_samp(liquid_oxygen) FILTER (WHERE gas_oxygen IS NOT NULL) * stddev_samp(gas_oxygen) FILTER (WHERE liquid_oxygen IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'liquid_oxygen' AS a, 'liquid_nitrogen' AS b, CASE WHEN count(*) FILTER (WHERE liquid_oxygen IS NOT NULL AND liquid_nitrogen IS NOT NULL) >= 2 AND stddev_samp(liquid_oxygen) FILTER (WHERE liquid_nitrogen IS NOT NULL) > 0 AND stddev_samp(liquid_nitrogen) FILTER (WHERE liquid_oxygen IS NOT NULL) > 0 THEN covar_samp(liquid_oxygen, liquid_nitrogen) / (stddev_samp(liquid_oxygen) FILTER (WHERE liquid_nitrogen IS NOT NULL) * stddev_samp(liquid_nitrogen) FILTER (WHERE liquid_oxygen IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'liquid_oxygen' AS a, 'liquid_oxygen' AS b, CASE WHEN count(*) FILTER (WHERE liquid_oxygen IS NOT NULL AND liquid_oxygen IS NOT NULL) >= 2 AND stddev_samp(liquid_oxygen) FILTER (WHERE liquid_oxygen IS NOT NULL) > 0 AND stddev_samp(liquid_oxygen) FILTER (WHERE liquid_oxygen IS NOT NULL) > 0 THEN covar_samp(liquid_oxygen, liquid_oxygen) / (stddev_samp(liquid_oxygen) FILTER (WHERE liquid_oxygen IS NOT NULL) * stddev_samp(liquid_oxygen) FILTER (WHERE liquid_oxygen IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'liquid_oxygen' AS a, 'liquid_argon' AS b, CASE WHEN count(*) FILTER (WHERE liquid_oxygen IS NOT NULL AND liquid_argon IS NOT NULL) >= 2 AND stddev_samp(liquid_oxygen) FILTER (WHERE liquid_argon IS NOT NULL) > 0 AND stddev_samp(liquid_argon) FILTER (WHERE liquid_oxygen IS NOT NULL) > 0 THEN covar_samp(liquid_oxygen, liquid_argon) / (stddev_samp(liquid_oxygen) FILTER (WHERE liquid_argon IS NOT NULL) * stddev_samp(liquid_argon) FILTER (WHERE liquid_oxygen IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'liquid_oxygen' AS a, 'cooling_water' AS b, CASE WHEN count(*) FILTER (WHERE liquid_oxygen IS NOT NULL AND cooling_water IS NOT NULL) >= 2 AND stddev_samp(liquid_oxygen) FILTER (WHERE cooling_water IS NOT NULL) > 0 AND stddev_samp(cooling_water) FILTER (WHERE liquid_oxygen IS NOT NULL) > 0 THEN covar_samp(liquid_oxygen, cooling_water) / (stddev_samp(liquid_oxygen) FILTER (WHERE cooling_water IS NOT NULL) * stddev_samp(cooling_water) FILTER (WHERE liquid_oxygen IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'liquid_oxygen' AS a, 'power' AS b, CASE WHEN count(*) FILTER (WHERE liquid_oxygen IS NOT NULL AND power IS NOT NULL) >= 2 AND stddev_samp(liquid_oxygen) FILTER (WHERE power IS NOT NULL) > 0 AND stddev_samp(power) FILTER (WHERE liquid_oxygen IS NOT NULL) > 0 THEN covar_samp(liquid_oxygen, power) / (stddev_samp(liquid_oxygen) FILTER (WHERE power IS NOT NULL) * stddev_samp(power) FILTER (WHERE liquid_oxygen IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'liquid_oxygen' AS a, 'hour' AS b, CASE WHEN count(*) FILTER (WHERE liquid_oxygen IS NOT NULL AND hour IS NOT NULL) >= 2 AND stddev_samp(liquid_oxygen) FILTER (WHERE hour IS NOT NULL) > 0 AND stddev_samp(hour) FILTER (WHERE liquid_oxygen IS NOT NULL) > 0 THEN covar_samp(liquid_oxygen, hour) / (stddev_samp(liquid_oxygen) FILTER (WHERE hour IS NOT NULL) * stddev_samp(hour) FILTER (WHERE liquid_oxygen IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'liquid_oxygen' AS a, 'dow' AS b, CASE WHEN count(*) FILTER (WHERE liquid_oxygen IS NOT NULL AND dow IS NOT NULL) >= 2 AND stddev_samp(liquid_oxygen) FILTER (WHERE dow IS NOT NULL) > 0 AND stddev_samp(dow) FILTER (WHERE liquid_oxygen IS NOT NULL) > 0 THEN covar_samp(liquid_oxygen, dow) / (stddev_samp(liquid_oxygen) FILTER (WHERE dow IS NOT NULL) * stddev_samp(dow) FILTER (WHERE liquid_oxygen IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'liquid_argon' AS a, 'gas_oxygen' AS b, CASE WHEN count(*) FILTER (WHERE liquid_argon IS NOT NULL AND gas_oxygen IS NOT NULL) >= 2 AND stddev_samp(liquid_argon) FILTER (WHERE gas_oxygen IS NOT NULL) > 0 AND stddev_samp(gas_oxygen) FILTER (WHERE liquid_argon IS NOT NULL) > 0 THEN covar_samp(liquid_argon, gas_oxygen) / (stddev_samp(liquid_argon) FILTER (WHERE gas_oxygen IS NOT NULL) * stddev_samp(gas_oxygen) FILTER (WHERE liquid_argon IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'liquid_argon' AS a, 'liquid_nitrogen' AS b, CASE WHEN count(*) FILTER (WHERE liquid_argon IS NOT NULL AND liquid_nitrogen IS NOT NULL) >= 2 AND stddev_samp(liquid_argon) FILTER (WHERE liquid_nitrogen IS NOT NULL) > 0 AND stddev_samp(liquid_nitrogen) FILTER (WHERE liquid_argon IS NOT NULL) > 0 THEN covar_samp(liquid_argon, liquid_nitrogen) / (stddev_samp(liquid_argon) FILTER (WHERE liquid_nitrogen IS NOT NULL) * stddev_samp(liquid_nitrogen) FILTER (WHERE liquid_argon IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'liquid_argon' AS a, 'liquid_oxygen' AS b, CASE WHEN count(*) FILTER (WHERE liquid_argon IS NOT NULL AND liquid_oxygen IS NOT NULL) >= 2 AND stddev_samp(liquid_argon) FILTER (WHERE liquid_oxygen IS NOT NULL) > 0 AND stddev_samp(liquid_oxygen) FILTER (WHERE liquid_argon IS NOT NULL) > 0 THEN covar_samp(liquid_argon, liquid_oxygen) / (stddev_samp(liquid_argon) FILTER (WHERE liquid_oxygen IS NOT NULL) * stddev_samp(liquid_oxygen) FILTER (WHERE liquid_argon IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'liquid_argon' AS a, 'liquid_argon' AS b, CASE WHEN count(*) FILTER (WHERE liquid_argon IS NOT NULL AND liquid_argon IS NOT NULL) >= 2 AND stddev_samp(liquid_argon) FILTER (WHERE liquid_argon IS NOT NULL) > 0 AND stddev_samp(liquid_argon) FILTER (WHERE liquid_argon IS NOT NULL) > 0 THEN covar_samp(liquid_argon, liquid_argon) / (stddev_samp(liquid_argon) FILTER (WHERE liquid_argon IS NOT NULL) * stddev_samp(liquid_argon) FILTER (WHERE liquid_argon IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'liquid_argon' AS a, 'cooling_water' AS b, CASE WHEN count(*) FILTER (WHERE liquid_argon IS NOT NULL AND cooling_water IS NOT NULL) >= 2 AND stddev_samp(liquid_argon) FILTER (WHERE cooling_water IS NOT NULL) > 0 AND stddev_samp(cooling_water) FILTER (WHERE liquid_argon IS NOT NULL) > 0 THEN covar_samp(liquid_argon, cooling_water) / (stddev_samp(liquid_argon) FILTER (WHERE cooling_water IS NOT NULL) * stddev_samp(cooling_water) FILTER (WHERE liquid_argon IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'liquid_argon' AS a, 'power' AS b, CASE WHEN count(*) FILTER (WHERE liquid_argon IS NOT NULL AND power IS NOT NULL) >= 2 AND stddev_samp(liquid_argon) FILTER (WHERE power IS NOT NULL) > 0 AND stddev_samp(power) FILTER (WHERE liquid_argon IS NOT NULL) > 0 THEN covar_samp(liquid_argon, power) / (stddev_samp(liquid_argon) FILTER (WHERE power IS NOT NULL) * stddev_samp(power) FILTER (WHERE liquid_argon IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'liquid_argon' AS a, 'hour' AS b, CASE WHEN count(*) FILTER (WHERE liquid_argon IS NOT NULL AND hour IS NOT NULL) >= 2 AND stddev_samp(liquid_argon) FILTER (WHERE hour IS NOT NULL) > 0 AND stddev_samp(hour) FILTER (WHERE liquid_argon IS NOT NULL) > 0 THEN covar_samp(liquid_argon, hour) / (stddev_samp(liquid_argon) FILTER (WHERE hour IS NOT NULL) * stddev_samp(hour) FILTER (WHERE liquid_argon IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'liquid_argon' AS a, 'dow' AS b, CASE WHEN count(*) FILTER (WHERE liquid_argon IS NOT NULL AND dow IS NOT NULL) >= 2 AND stddev_samp(liquid_argon) FILTER (WHERE dow IS NOT NULL) > 0 AND stddev_samp(dow) FILTER (WHERE liquid_argon IS NOT NULL) > 0 THEN covar_samp(liquid_argon, dow) / (stddev_samp(liquid_argon) FILTER (WHERE dow IS NOT NULL) * stddev_samp(dow) FILTER (WHERE liquid_argon IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'cooling_water' AS a, 'gas_oxygen' AS b, CASE WHEN count(*) FILTER (WHERE cooling_water IS NOT NULL AND gas_oxygen IS NOT NULL) >= 2 AND stddev_samp(cooling_water) FILTER (WHERE gas_oxygen IS NOT NULL) > 0 AND stddev_samp(gas_oxygen) FILTER (WHERE cooling_water IS NOT NULL) > 0 THEN covar_samp(cooling_water, gas_oxygen) / (stddev_samp(cooling_water) FILTER (WHERE gas_oxygen IS NOT NULL) * stddev_samp(gas_oxygen) FILTER (WHERE cooling_water IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'cooling_water' AS a, 'liquid_nitrogen' AS b, CASE WHEN count(*) FILTER (WHERE cooling_water IS NOT NULL AND liquid_nitrogen IS NOT NULL) >= 2 AND stddev_samp(cooling_water) FILTER (WHERE liquid_nitrogen IS NOT NULL) > 0 AND stddev_samp(liquid_nitrogen) FILTER (WHERE cooling_water IS NOT NULL) > 0 THEN covar_samp(cooling_water, liquid_nitrogen) / (stddev_samp(cooling_water) FILTER (WHERE liquid_nitrogen IS NOT NULL) * stddev_samp(liquid_nitrogen) FILTER (WHERE cooling_water IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'cooling_water' AS a, 'liquid_oxygen' AS b, CASE WHEN count(*) FILTER (WHERE cooling_water IS NOT NULL AND liquid_oxygen IS NOT NULL) >= 2 AND stddev_samp(cooling_water) FILTER (WHERE liquid_oxygen IS NOT NULL) > 0 AND stddev_samp(liquid_oxygen) FILTER (WHERE cooling_water IS NOT NULL) > 0 THEN covar_samp(cooling_water, liquid_oxygen) / (stddev_samp(cooling_water) FILTER (WHERE liquid_oxygen IS NOT NULL) * stddev_samp(liquid_oxygen) FILTER (WHERE cooling_water IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'cooling_water' AS a, 'liquid_argon' AS b, CASE WHEN count(*) FILTER (WHERE cooling_water IS NOT NULL AND liquid_argon IS NOT NULL) >= 2 AND stddev_samp(cooling_water) FILTER (WHERE liquid_argon IS NOT NULL) > 0 AND stddev_samp(liquid_argon) FILTER (WHERE cooling_water IS NOT NULL) > 0 THEN covar_samp(cooling_water, liquid_argon) / (stddev_samp(cooling_water) FILTER (WHERE liquid_argon IS NOT NULL) * stddev_samp(liquid_argon) FILTER (WHERE cooling_water IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'cooling_water' AS a, 'cooling_water' AS b, CASE WHEN count(*) FILTER (WHERE cooling_water IS NOT NULL AND cooling_water IS NOT NULL) >= 2 AND stddev_samp(cooling_water) FILTER (WHERE cooling_water IS NOT NULL) > 0 AND stddev_samp(cooling_water) FILTER (WHERE cooling_water IS NOT NULL) > 0 THEN covar_samp(cooling_water, cooling_water) / (stddev_samp(cooling_water) FILTER (WHERE cooling_water IS NOT NULL) * stddev_samp(cooling_water) FILTER (WHERE cooling_water IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'cooling_water' AS a, 'power' AS b, CASE WHEN count(*) FILTER (WHERE cooling_water IS NOT NULL AND power IS NOT NULL) >= 2 AND stddev_samp(cooling_water) FILTER (WHERE power IS NOT NULL) > 0 AND stddev_samp(power) FILTER (WHERE cooling_water IS NOT NULL) > 0 THEN covar_samp(cooling_water, power) / (stddev_samp(cooling_water) FILTER (WHERE power IS NOT NULL) * stddev_samp(power) FILTER (WHERE cooling_water IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'cooling_water' AS a, 'hour' AS b, CASE WHEN count(*) FILTER (WHERE cooling_water IS NOT NULL AND hour IS NOT NULL) >= 2 AND stddev_samp(cooling_water) FILTER (WHERE hour IS NOT NULL) > 0 AND stddev_samp(hour) FILTER (WHERE cooling_water IS NOT NULL) > 0 THEN covar_samp(cooling_water, hour) / (stddev_samp(cooling_water) FILTER (WHERE hour IS NOT NULL) * stddev_samp(hour) FILTER (WHERE cooling_water IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'cooling_water' AS a, 'dow' AS b, CASE WHEN count(*) FILTER (WHERE cooling_water IS NOT NULL AND dow IS NOT NULL) >= 2 AND stddev_samp(cooling_water) FILTER (WHERE dow IS NOT NULL) > 0 AND stddev_samp(dow) FILTER (WHERE cooling_water IS NOT NULL) > 0 THEN covar_samp(cooling_water, dow) / (stddev_samp(cooling_water) FILTER (WHERE dow IS NOT NULL) * stddev_samp(dow) FILTER (WHERE cooling_water IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'power' AS a, 'gas_oxygen' AS b, CASE WHEN count(*) FILTER (WHERE power IS NOT NULL AND gas_oxygen IS NOT NULL) >= 2 AND stddev_samp(power) FILTER (WHERE gas_oxygen IS NOT NULL) > 0 AND stddev_samp(gas_oxygen) FILTER (WHERE power IS NOT NULL) > 0 THEN covar_samp(power, gas_oxygen) / (stddev_samp(power) FILTER (WHERE gas_oxygen IS NOT NULL) * stddev_samp(gas_oxygen) FILTER (WHERE power IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'power' AS a, 'liquid_nitrogen' AS b, CASE WHEN count(*) FILTER (WHERE power IS NOT NULL AND liquid_nitrogen IS NOT NULL) >= 2 AND stddev_samp(power) FILTER (WHERE liquid_nitrogen IS NOT NULL) > 0 AND stddev_samp(liquid_nitrogen) FILTER (WHERE power IS NOT NULL) > 0 THEN covar_samp(power, liquid_nitrogen) / (stddev_samp(power) FILTER (WHERE liquid_nitrogen IS NOT NULL) * stddev_samp(liquid_nitrogen) FILTER (WHERE power IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'power' AS a, 'liquid_oxygen' AS b, CASE WHEN count(*) FILTER (WHERE power IS NOT NULL AND liquid_oxygen IS NOT NULL) >= 2 AND stddev_samp(power) FILTER (WHERE liquid_oxygen IS NOT NULL) > 0 AND stddev_samp(liquid_oxygen) FILTER (WHERE power IS NOT NULL) > 0 THEN covar_samp(power, liquid_oxygen) / (stddev_samp(power) FILTER (WHERE liquid_oxygen IS NOT NULL) * stddev_samp(liquid_oxygen) FILTER (WHERE power IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'power' AS a, 'liquid_argon' AS b, CASE WHEN count(*) FILTER (WHERE power IS NOT NULL AND liquid_argon IS NOT NULL) >= 2 AND stddev_samp(power) FILTER (WHERE liquid_argon IS NOT NULL) > 0 AND stddev_samp(liquid_argon) FILTER (WHERE power IS NOT NULL) > 0 THEN covar_samp(power, liquid_argon) / (stddev_samp(power) FILTER (WHERE liquid_argon IS NOT NULL) * stddev_samp(liquid_argon) FILTER (WHERE power IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'power' AS a, 'cooling_water' AS b, CASE WHEN count(*) FILTER (WHERE power IS NOT NULL AND cooling_water IS NOT NULL) >= 2 AND stddev_samp(power) FILTER (WHERE cooling_water IS NOT NULL) > 0 AND stddev_samp(cooling_water) FILTER (WHERE power IS NOT NULL) > 0 THEN covar_samp(power, cooling_water) / (stddev_samp(power) FILTER (WHERE cooling_water IS NOT NULL) * stddev_samp(cooling_water) FILTER (WHERE power IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'power' AS a, 'power' AS b, CASE WHEN count(*) FILTER (WHERE power IS NOT NULL AND power IS NOT NULL) >= 2 AND stddev_samp(power) FILTER (WHERE power IS NOT NULL) > 0 AND stddev_samp(power) FILTER (WHERE power IS NOT NULL) > 0 THEN covar_samp(power, power) / (stddev_samp(power) FILTER (WHERE power IS NOT NULL) * stddev_samp(power) FILTER (WHERE power IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'power' AS a, 'hour' AS b, CASE WHEN count(*) FILTER (WHERE power IS NOT NULL AND hour IS NOT NULL) >= 2 AND stddev_samp(power) FILTER (WHERE hour IS NOT NULL) > 0 AND stddev_samp(hour) FILTER (WHERE power IS NOT NULL) > 0 THEN covar_samp(power, hour) / (stddev_samp(power) FILTER (WHERE hour IS NOT NULL) * stddev_samp(hour) FILTER (WHERE power IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'power' AS a, 'dow' AS b, CASE WHEN count(*) FILTER (WHERE power IS NOT NULL AND dow IS NOT NULL) >= 2 AND stddev_samp(power) FILTER (WHERE dow IS NOT NULL) > 0 AND stddev_samp(dow) FILTER (WHERE power IS NOT NULL) > 0 THEN covar_samp(power, dow) / (stddev_samp(power) FILTER (WHERE dow IS NOT NULL) * stddev_samp(dow) FILTER (WHERE power IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'hour' AS a, 'gas_oxygen' AS b, CASE WHEN count(*) FILTER (WHERE hour IS NOT NULL AND gas_oxygen IS NOT NULL) >= 2 AND stddev_samp(hour) FILTER (WHERE gas_oxygen IS NOT NULL) > 0 AND stddev_samp(gas_oxygen) FILTER (WHERE hour IS NOT NULL) > 0 THEN covar_samp(hour, gas_oxygen) / (stddev_samp(hour) FILTER (WHERE gas_oxygen IS NOT NULL) * stddev_samp(gas_oxygen) FILTER (WHERE hour IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'hour' AS a, 'liquid_nitrogen' AS b, CASE WHEN count(*) FILTER (WHERE hour IS NOT NULL AND liquid_nitrogen IS NOT NULL) >= 2 AND stddev_samp(hour) FILTER (WHERE liquid_nitrogen IS NOT NULL) > 0 AND stddev_samp(liquid_nitrogen) FILTER (WHERE hour IS NOT NULL) > 0 THEN covar_samp(hour, liquid_nitrogen) / (stddev_samp(hour) FILTER (WHERE liquid_nitrogen IS NOT NULL) * stddev_samp(liquid_nitrogen) FILTER (WHERE hour IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'hour' AS a, 'liquid_oxygen' AS b, CASE WHEN count(*) FILTER (WHERE hour IS NOT NULL AND liquid_oxygen IS NOT NULL) >= 2 AND stddev_samp(hour) FILTER (WHERE liquid_oxygen IS NOT NULL) > 0 AND stddev_samp(liquid_oxygen) FILTER (WHERE hour IS NOT NULL) > 0 THEN covar_samp(hour, liquid_oxygen) / (stddev_samp(hour) FILTER (WHERE liquid_oxygen IS NOT NULL) * stddev_samp(liquid_oxygen) FILTER (WHERE hour IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'hour' AS a, 'liquid_argon' AS b, CASE WHEN count(*) FILTER (WHERE hour IS NOT NULL AND liquid_argon IS NOT NULL) >= 2 AND stddev_samp(hour) FILTER (WHERE liquid_argon IS NOT NULL) > 0 AND stddev_samp(liquid_argon) FILTER (WHERE hour IS NOT NULL) > 0 THEN covar_samp(hour, liquid_argon) / (stddev_samp(hour) FILTER (WHERE liquid_argon IS NOT NULL) * stddev_samp(liquid_argon) FILTER (WHERE hour IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'hour' AS a, 'cooling_water' AS b, CASE WHEN count(*) FILTER (WHERE hour IS NOT NULL AND cooling_water IS NOT NULL) >= 2 AND stddev_samp(hour) FILTER (WHERE cooling_water IS NOT NULL) > 0 AND stddev_samp(cooling_water) FILTER (WHERE hour IS NOT NULL) > 0 THEN covar_samp(hour, cooling_water) / (stddev_samp(hour) FILTER (WHERE cooling_water IS NOT NULL) * stddev_samp(cooling_water) FILTER (WHERE hour IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'hour' AS a, 'power' AS b, CASE WHEN count(*) FILTER (WHERE hour IS NOT NULL AND power IS NOT NULL) >= 2 AND stddev_samp(hour) FILTER (WHERE power IS NOT NULL) > 0 AND stddev_samp(power) FILTER (WHERE hour IS NOT NULL) > 0 THEN covar_samp(hour, power) / (stddev_samp(hour) FILTER (WHERE power IS NOT NULL) * stddev_samp(power) FILTER (WHERE hour IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'hour' AS a, 'hour' AS b, CASE WHEN count(*) FILTER (WHERE hour IS NOT NULL AND hour IS NOT NULL) >= 2 AND stddev_samp(hour) FILTER (WHERE hour IS NOT NULL) > 0 AND stddev_samp(hour) FILTER (WHERE hour IS NOT NULL) > 0 THEN covar_samp(hour, hour) / (stddev_samp(hour) FILTER (WHERE hour IS NOT NULL) * stddev_samp(hour) FILTER (WHERE hour IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'hour' AS a, 'dow' AS b, CASE WHEN count(*) FILTER (WHERE hour IS NOT NULL AND dow IS NOT NULL) >= 2 AND stddev_samp(hour) FILTER (WHERE dow IS NOT NULL) > 0 AND stddev_samp(dow) FILTER (WHERE hour IS NOT NULL) > 0 THEN covar_samp(hour, dow) / (stddev_samp(hour) FILTER (WHERE dow IS NOT NULL) * stddev_samp(dow) FILTER (WHERE hour IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'dow' AS a, 'gas_oxygen' AS b, CASE WHEN count(*) FILTER (WHERE dow IS NOT NULL AND gas_oxygen IS NOT NULL) >= 2 AND stddev_samp(dow) FILTER (WHERE gas_oxygen IS NOT NULL) > 0 AND stddev_samp(gas_oxygen) FILTER (WHERE dow IS NOT NULL) > 0 THEN covar_samp(dow, gas_oxygen) / (stddev_samp(dow) FILTER (WHERE gas_oxygen IS NOT NULL) * stddev_samp(gas_oxygen) FILTER (WHERE dow IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'dow' AS a, 'liquid_nitrogen' AS b, CASE WHEN count(*) FILTER (WHERE dow IS NOT NULL AND liquid_nitrogen IS NOT NULL) >= 2 AND stddev_samp(dow) FILTER (WHERE liquid_nitrogen IS NOT NULL) > 0 AND stddev_samp(liquid_nitrogen) FILTER (WHERE dow IS NOT NULL) > 0 THEN covar_samp(dow, liquid_nitrogen) / (stddev_samp(dow) FILTER (WHERE liquid_nitrogen IS NOT NULL) * stddev_samp(liquid_nitrogen) FILTER (WHERE dow IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'dow' AS a, 'liquid_oxygen' AS b, CASE WHEN count(*) FILTER (WHERE dow IS NOT NULL AND liquid_oxygen IS NOT NULL) >= 2 AND stddev_samp(dow) FILTER (WHERE liquid_oxygen IS NOT NULL) > 0 AND stddev_samp(liquid_oxygen) FILTER (WHERE dow IS NOT NULL) > 0 THEN covar_samp(dow, liquid_oxygen) / (stddev_samp(dow) FILTER (WHERE liquid_oxygen IS NOT NULL) * stddev_samp(liquid_oxygen) FILTER (WHERE dow IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'dow' AS a, 'liquid_argon' AS b, CASE WHEN count(*) FILTER (WHERE dow IS NOT NULL AND liquid_argon IS NOT NULL) >= 2 AND stddev_samp(dow) FILTER (WHERE liquid_argon IS NOT NULL) > 0 AND stddev_samp(liquid_argon) FILTER (WHERE dow IS NOT NULL) > 0 THEN covar_samp(dow, liquid_argon) / (stddev_samp(dow) FILTER (WHERE liquid_argon IS NOT NULL) * stddev_samp(liquid_argon) FILTER (WHERE dow IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'dow' AS a, 'cooling_water' AS b, CASE WHEN count(*) FILTER (WHERE dow IS NOT NULL AND cooling_water IS NOT NULL) >= 2 AND stddev_samp(dow) FILTER (WHERE cooling_water IS NOT NULL) > 0 AND stddev_samp(cooling_water) FILTER (WHERE dow IS NOT NULL) > 0 THEN covar_samp(dow, cooling_water) / (stddev_samp(dow) FILTER (WHERE cooling_water IS NOT NULL) * stddev_samp(cooling_water) FILTER (WHERE dow IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'dow' AS a, 'power' AS b, CASE WHEN count(*) FILTER (WHERE dow IS NOT NULL AND power IS NOT NULL) >= 2 AND stddev_samp(dow) FILTER (WHERE power IS NOT NULL) > 0 AND stddev_samp(power) FILTER (WHERE dow IS NOT NULL) > 0 THEN covar_samp(dow, power) / (stddev_samp(dow) FILTER (WHERE power IS NOT NULL) * stddev_samp(power) FILTER (WHERE dow IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'dow' AS a, 'hour' AS b, CASE WHEN count(*) FILTER (WHERE dow IS NOT NULL AND hour IS NOT NULL) >= 2 AND stddev_samp(dow) FILTER (WHERE hour IS NOT NULL) > 0 AND stddev_samp(hour) FILTER (WHERE dow IS NOT NULL) > 0 THEN covar_samp(dow, hour) / (stddev_samp(dow) FILTER (WHERE hour IS NOT NULL) * stddev_samp(hour) FILTER (WHERE dow IS NOT NULL)) END AS r FROM _clean_sensors
UNION ALL
SELECT 'dow' AS a, 'dow' AS b, CASE WHEN count(*) FILTER (WHERE dow IS NOT NULL AND dow IS NOT NULL) >= 2 AND stddev_samp(dow) FILTER (WHERE dow IS NOT NULL) > 0 AND stddev_samp(dow) FILTER (WHERE dow IS NOT NULL) > 0 THEN covar_samp(dow, dow) / (stddev_samp(dow) FILTER (WHERE dow IS NOT NULL) * stddev_samp(dow) FILTER (WHERE dow IS NOT NULL)) END AS r FROM _clean_sensors
