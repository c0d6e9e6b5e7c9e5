SELECT 'gas' AS attribute, gas AS value, count(*) AS rows FROM demand_history WHERE gas IS NOT NULL GROUP BY gas
UNION ALL
SELECT 'market_domain', market_domain, count(*) FROM demand_history WHERE market_domain IS NOT NULL GROUP BY market_domain
UNION ALL
SELECT 'zip_code', CAST(zip_code AS VARCHAR), count(*) FROM demand_history WHERE zip_code IS NOT NULL GROUP BY zip_code
UNION ALL
SELECT 'month', month, count(*) FROM demand_history WHERE month IS NOT NULL GROUP BY month
