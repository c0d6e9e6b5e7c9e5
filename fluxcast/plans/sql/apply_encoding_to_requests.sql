-- uses: _demand_panel
WITH l AS (SELECT * FROM _demand_panel WHERE volume IS NOT NULL),
g AS (SELECT avg(volume) AS g FROM l),
tl AS (
  SELECT 'gas' AS column_name, gas AS key, volume FROM l
  UNION ALL SELECT 'market_domain', market_domain, volume FROM l
  UNION ALL SELECT 'zip_code', CAST(zip_code AS VARCHAR), volume FROM l
  UNION ALL SELECT 'customer_id', CAST(customer_id AS VARCHAR), volume FROM l
  UNION ALL SELECT 'period', CAST(period AS VARCHAR), volume FROM l
),
st AS (SELECT column_name, key, avg(volume) AS m FROM tl GROUP BY ALL),
rq AS (
  SELECT r.request_id, p.*
  FROM (SELECT request_id, customer_id,
               CAST((year - 2015) * 12 + CASE month WHEN 'January' THEN 1 WHEN 'February' THEN 2
                 WHEN 'March' THEN 3 WHEN 'April' THEN 4 WHEN 'May' THEN 5 WHEN 'June' THEN 6
                 WHEN 'July' THEN 7 WHEN 'August' THEN 8 WHEN 'September' THEN 9
                 WHEN 'October' THEN 10 WHEN 'November' THEN 11 WHEN 'December' THEN 12 END - 11 AS INTEGER) AS period
        FROM demand_requests) r
  JOIN _demand_panel p ON p.customer_id = r.customer_id AND p.period = r.period
),
rl AS (
  SELECT request_id, 'gas' AS column_name, gas AS key FROM rq
  UNION ALL SELECT request_id, 'market_domain', market_domain FROM rq
  UNION ALL SELECT request_id, 'zip_code', CAST(zip_code AS VARCHAR) FROM rq
  UNION ALL SELECT request_id, 'customer_id', CAST(customer_id AS VARCHAR) FROM rq
  UNION ALL SELECT request_id, 'period', CAST(period AS VARCHAR) FROM rq
)
SELECT rl.request_id, rl.column_name, coalesce(st.m, g.g) AS value
FROM rl CROSS JOIN g LEFT JOIN st ON st.column_name = rl.column_name AND st.key IS NOT DISTINCT FROM rl.key
