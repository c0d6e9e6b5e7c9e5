-- uses: _demand_panel
WITH lab AS (SELECT * FROM _demand_panel WHERE volume IS NOT NULL),
f AS (
  SELECT 1 AS lag, l.market_domain, l.volume,
         coalesce(p.volume, avg(l.volume) OVER (PARTITION BY l.customer_id)) AS forecast
  FROM lab l LEFT JOIN lab p ON p.customer_id = l.customer_id AND p.period = l.period - 1
  UNION ALL
  SELECT 2 AS lag, l.market_domain, l.volume, p.volume AS forecast
  FROM lab l JOIN lab p ON p.customer_id = l.customer_id AND p.period = l.period - 2
)
SELECT lag, market_domain, count(*) AS rows, sqrt(avg((volume - forecast) ^ 2)) AS rmse
FROM f WHERE market_domain IS NOT NULL GROUP BY lag, market_domain
UNION ALL
SELECT lag, NULL AS market_domain, count(*) AS rows, sqrt(avg((volume - forecast) ^ 2)) AS rmse
FROM f GROUP BY lag
