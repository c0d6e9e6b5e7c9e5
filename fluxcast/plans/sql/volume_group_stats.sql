-- uses: _demand_panel
WITH l AS (SELECT * FROM _demand_panel WHERE volume IS NOT NULL)
SELECT market_domain, gas, sum(volume) AS total, count(*) AS rows, avg(volume) AS mean,
       median(volume) AS median, min(volume) AS min, max(volume) AS max
FROM l WHERE market_domain IS NOT NULL AND gas IS NOT NULL GROUP BY market_domain, gas
UNION ALL
SELECT NULL, NULL, sum(volume), count(*), avg(volume), median(volume), min(volume), max(volume) FROM l
