-- Usable rows of the history export, copies included, with their period and parsed sales figure.
SELECT customer_id, CAST((year - 2015) * 12 + number - 11 AS INTEGER) AS period, gas, market_domain,
       TRY_CAST(replace(trim(sales_cr), ',', '.') AS DOUBLE) AS sales, zip_code
FROM (
  SELECT *, list_position(['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August',
                           'September', 'October', 'November', 'December'], month) AS number
  FROM demand_history WHERE customer_id IS NOT NULL
) WHERE number > 0
