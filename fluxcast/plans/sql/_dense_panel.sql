-- uses: _demand_panel
-- Every month between each customer's first and last month.
WITH spans AS (
  SELECT customer_id, min(gas) AS gas, min(market_domain) AS market_domain, min(sales) AS sales,
         min(zip_code) AS zip_code, min(period) AS lo, max(period) AS hi
  FROM _demand_panel GROUP BY customer_id
),
grid AS (
  SELECT customer_id, gas, market_domain, sales, zip_code,
         CAST(unnest(range(lo, hi + 1)) AS INTEGER) AS period
  FROM spans
)
SELECT g.customer_id, g.period, g.gas, g.market_domain, g.sales, g.zip_code, p.volume,
       p.customer_id IS NULL AS filled
FROM grid g LEFT JOIN _demand_panel p ON p.customer_id = g.customer_id AND p.period = g.period
