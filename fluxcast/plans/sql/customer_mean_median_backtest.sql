-- uses: _demand_panel
WITH l AS (SELECT * FROM _demand_panel WHERE volume IS NOT NULL),
tr AS (SELECT * FROM l WHERE period <= 13),
va AS (SELECT * FROM l WHERE period BETWEEN 14 AND 18),
g AS (SELECT avg(volume) AS g FROM tr),
cs AS (SELECT customer_id, avg(volume) AS m, median(volume) AS med FROM tr GROUP BY customer_id)
SELECT 'global_mean' AS method, count(*) AS rows, sqrt(avg((va.volume - g.g) ^ 2)) AS rmse FROM va, g
UNION ALL
SELECT 'customer_mean', count(*), sqrt(avg((va.volume - cs.m) ^ 2)) FROM va JOIN cs ON cs.customer_id = va.customer_id
UNION ALL
SELECT 'customer_median', count(*), sqrt(avg((va.volume - coalesce(cs.med, g.g)) ^ 2))
FROM va CROSS JOIN g LEFT JOIN cs ON cs.customer_id = va.customer_id
