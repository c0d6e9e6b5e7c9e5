-- uses: _history_rows
-- The customers that each row without a customer number could belong to.
WITH lost AS (
  SELECT row_number() OVER () AS k, gas, market_domain, TRY_CAST(replace(trim(sales_cr), ',', '.') AS DOUBLE) AS sales, zip_code,
         CAST((year - 2015) * 12 + number - 11 AS INTEGER) AS period, TRY_CAST(replace(trim(volume), ',', '.') AS DOUBLE) AS volume
  FROM (
    SELECT DISTINCT *, list_position(['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August',
                                      'September', 'October', 'November', 'December'], month) AS number
    FROM demand_history WHERE customer_id IS NULL
  ) WHERE number > 0
),
customers AS (
  SELECT customer_id, min(gas) AS gas, min(market_domain) AS market_domain, min(sales) AS sales, min(zip_code) AS zip_code, list(period) AS taken
  FROM _history_rows GROUP BY 1
)
SELECT l.gas, l.market_domain, l.sales, l.zip_code, l.period, l.volume, count(c.customer_id) AS matches,
       CASE WHEN count(c.customer_id) = 1 THEN min(c.customer_id) END AS customer_id
FROM lost l LEFT JOIN customers c
  ON c.sales = l.sales AND coalesce(c.gas = l.gas, true) AND coalesce(c.market_domain = l.market_domain, true)
 AND coalesce(c.zip_code = l.zip_code, true) AND NOT list_contains(c.taken, l.period)
GROUP BY l.k, l.gas, l.market_domain, l.sales, l.zip_code, l.period, l.volume
