WITH h AS (SELECT * FROM demand_history WHERE customer_id IS NOT NULL),
c AS (
  SELECT 'gas' AS attribute, customer_id, count(DISTINCT gas) AS "values" FROM h GROUP BY customer_id
  UNION ALL SELECT 'market_domain', customer_id, count(DISTINCT market_domain) FROM h GROUP BY customer_id
  UNION ALL SELECT 'sales_cr', customer_id, count(DISTINCT sales_cr) FROM h GROUP BY customer_id
  UNION ALL SELECT 'zip_code', customer_id, count(DISTINCT zip_code) FROM h GROUP BY customer_id
)
SELECT attribute, customer_id, "values" FROM c WHERE "values" > 1
