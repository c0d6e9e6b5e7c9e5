-- uses: _demand_panel
WITH t AS (
  SELECT customer_id, min(market_domain) AS m, min(sales) AS x, sum(volume) AS y
  FROM _demand_panel WHERE volume IS NOT NULL GROUP BY customer_id
),
b AS (SELECT m, CASE WHEN y IS NOT NULL THEN x END AS x, CASE WHEN x IS NOT NULL THEN y END AS y FROM t),
g AS (
  SELECT m AS market_domain, count(x) AS n, var_pop(x) AS vx, var_pop(y) AS vy,
         covar_pop(x, y) AS cxy, avg(x) AS mx, avg(y) AS my
  FROM b WHERE m IS NOT NULL GROUP BY m
  UNION ALL
  SELECT NULL, count(x), var_pop(x), var_pop(y), covar_pop(x, y), avg(x), avg(y) FROM b
)
SELECT market_domain, n AS customers,
       CASE WHEN n >= 2 AND vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN n >= 2 AND vx > 0 THEN my - (cxy / vx) * mx END AS intercept,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN (cxy / sqrt(vx * vy)) ^ 2 END AS r2
FROM g
