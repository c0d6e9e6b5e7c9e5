-- uses: _demand_panel
WITH c AS (
  SELECT customer_id, market_domain, gas, sum(volume) FILTER (period BETWEEN 0 AND 6) AS b, sum(volume) FILTER (period BETWEEN 12 AND 18) AS a
  FROM _demand_panel WHERE volume IS NOT NULL AND (period BETWEEN 0 AND 6 OR period BETWEEN 12 AND 18) GROUP BY 1, 2, 3
)
SELECT market_domain, gas, coalesce(sum(b), 0) AS before_volume, coalesce(sum(a), 0) AS after_volume,
       coalesce(sum(a) FILTER (b IS NULL), 0) AS won, coalesce(-sum(b) FILTER (a IS NULL), 0) AS lost,
       coalesce(sum(a - b) FILTER (a > b), 0) AS more, coalesce(sum(a - b) FILTER (a < b), 0) AS less,
       count(*) FILTER (b IS NULL) AS customers_won, count(*) FILTER (a IS NULL) AS customers_lost
FROM c GROUP BY 1, 2
