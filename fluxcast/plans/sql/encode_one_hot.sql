-- uses: _demand_panel
WITH v AS (
  SELECT DISTINCT 'gas' AS column_name, gas AS value FROM _demand_panel WHERE volume IS NOT NULL AND gas IS NOT NULL
  UNION SELECT DISTINCT 'market_domain', market_domain FROM _demand_panel WHERE volume IS NOT NULL AND market_domain IS NOT NULL
),
voc AS (SELECT column_name, list(value ORDER BY value) AS vals FROM v GROUP BY column_name),
l AS (
  SELECT customer_id, period, 'gas' AS column_name, gas AS value FROM _demand_panel
  UNION ALL SELECT customer_id, period, 'market_domain', market_domain FROM _demand_panel
)
SELECT l.customer_id, l.period, l.column_name,
       coalesce(list_transform(voc.vals, lambda x: CASE WHEN x = l.value THEN 1 ELSE 0 END), []) AS indicators
FROM l LEFT JOIN voc ON voc.column_name = l.column_name
