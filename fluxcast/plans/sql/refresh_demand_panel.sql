-- uses: _history_rows
SELECT period, CAST(sum(rows) AS BIGINT) AS rows, count(*) AS customers,
       count(*) FILTER (place = 1) AS new_customers,
       count(*) FILTER (place > 1 AND (gas_before IS DISTINCT FROM least(gas_before, gas)
         OR market_before IS DISTINCT FROM least(market_before, market_domain)
         OR sales_before IS DISTINCT FROM least(sales_before, sales)
         OR zip_before IS DISTINCT FROM least(zip_before, zip_code))) AS changed_customers
FROM (
  SELECT *, row_number() OVER w AS place,
         min(gas) OVER before AS gas_before, min(market_domain) OVER before AS market_before,
         min(sales) OVER before AS sales_before, min(zip_code) OVER before AS zip_before
  FROM (SELECT customer_id, period, count(*) AS rows, min(gas) AS gas, min(market_domain) AS market_domain,
               min(sales) AS sales, min(zip_code) AS zip_code
        FROM _history_rows GROUP BY customer_id, period)
  WINDOW w AS (PARTITION BY customer_id ORDER BY period),
         before AS (PARTITION BY customer_id ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
) GROUP BY period
