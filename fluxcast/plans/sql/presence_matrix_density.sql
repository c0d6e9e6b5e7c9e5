-- uses: _demand_panel, _clean_sensors
WITH cells AS (
SELECT 'power_vs_gas_oxygen' AS kind, CAST(CASE WHEN (max(gas_oxygen) OVER () - min(gas_oxygen) OVER ()) > 0 THEN least(floor((gas_oxygen - min(gas_oxygen) OVER ()) / ((max(gas_oxygen) OVER () - min(gas_oxygen) OVER ()) / 20)), 19) ELSE 0 END AS INTEGER) AS x, CAST(CASE WHEN (max(power) OVER () - min(power) OVER ()) > 0 THEN least(floor((power - min(power) OVER ()) / ((max(power) OVER () - min(power) OVER ()) / 20)), 19) ELSE 0 END AS INTEGER) AS y FROM _clean_sensors
UNION ALL
SELECT 'power_vs_liquid_nitrogen' AS kind, CAST(CASE WHEN (max(liquid_nitrogen) OVER () - min(liquid_nitrogen) OVER ()) > 0 THEN least(floor((liquid_nitrogen - min(liquid_nitrogen) OVER ()) / ((max(liquid_nitrogen) OVER () - min(liquid_nitrogen) OVER ()) / 20)), 19) ELSE 0 END AS INTEGER) AS x, CAST(CASE WHEN (max(power) OVER () - min(power) OVER ()) > 0 THEN least(floor((power - min(power) OVER ()) / ((max(power) OVER () - min(power) OVER ()) / 20)), 19) ELSE 0 END AS INTEGER) AS y FROM _clean_sensors
UNION ALL
SELECT 'power_vs_liquid_oxygen' AS kind, CAST(CASE WHEN (max(liquid_oxygen) OVER () - min(liquid_oxygen) OVER ()) > 0 THEN least(floor((liquid_oxygen - min(liquid_oxygen) OVER ()) / ((max(liquid_oxygen) OVER () - min(liquid_oxygen) OVER ()) / 20)), 19) ELSE 0 END AS INTEGER) AS x, CAST(CASE WHEN (max(power) OVER () - min(power) OVER ()) > 0 THEN least(floor((power - min(power) OVER ()) / ((max(power) OVER () - min(power) OVER ()) / 20)), 19) ELSE 0 END AS INTEGER) AS y FROM _clean_sensors
UNION ALL
SELECT 'power_vs_liquid_argon' AS kind, CAST(CASE WHEN (max(liquid_argon) OVER () - min(liquid_argon) OVER ()) > 0 THEN least(floor((liquid_argon - min(liquid_argon) OVER ()) / ((max(liquid_argon) OVER () - min(liquid_argon) OVER ()) / 20)), 19) ELSE 0 END AS INTEGER) AS x, CAST(CASE WHEN (max(power) OVER () - min(power) OVER ()) > 0 THEN least(floor((power - min(power) OVER ()) / ((max(power) OVER () - min(power) OVER ()) / 20)), 19) ELSE 0 END AS INTEGER) AS y FROM _clean_sensors
UNION ALL
SELECT 'power_vs_cooling_water' AS kind, CAST(CASE WHEN (max(cooling_water) OVER () - min(cooling_water) OVER ()) > 0 THEN least(floor((cooling_water - min(cooling_water) OVER ()) / ((max(cooling_water) OVER () - min(cooling_water) OVER ()) / 20)), 19) ELSE 0 END AS INTEGER) AS x, CAST(CASE WHEN (max(power) OVER () - min(power) OVER ()) > 0 THEN least(floor((power - min(power) OVER ()) / ((max(power) OVER () - min(power) OVER ()) / 20)), 19) ELSE 0 END AS INTEGER) AS y FROM _clean_sensors
),
m AS (SELECT CAST(unnest(range(0, 27)) AS INTEGER) AS x)
SELECT 'presence' AS kind, m.x, CAST(NULL AS INTEGER) AS y, count(DISTINCT p.customer_id) AS rows FROM m LEFT JOIN _demand_panel p ON p.period = m.x GROUP BY m.x
UNION ALL
SELECT kind, x, y, count(*) AS rows FROM cells GROUP BY kind, x, y
