-- uses: _demand_panel
WITH v AS (
  SELECT DISTINCT 'gas' AS column_name, gas AS value FROM _demand_panel WHERE volume IS NOT NULL AND gas IS NOT NULL
  UNION SELECT DISTINCT 'market_domain', market_domain FROM _demand_panel WHERE volume IS NOT NULL AND market_domain IS NOT NULL
)
SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE "binary") - 1 AS INTEGER) AS code FROM v
