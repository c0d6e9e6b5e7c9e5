-- The typed monthly panel: one row per (customer_id, period) of history or requests.
WITH hist AS (
  SELECT customer_id,
         CAST((year - 2015) * 12 + mnum - 11 AS INTEGER) AS period,
         gas, market_domain,
         TRY_CAST(replace(trim(sales_cr), ',', '.') AS DOUBLE) AS sales,
         zip_code,
         TRY_CAST(replace(trim(volume), ',', '.') AS DOUBLE) AS volume
  FROM (
    SELECT DISTINCT customer_id, gas, market_domain, sales_cr, zip_code, year, month, volume,
      CASE month WHEN 'January' THEN 1 WHEN 'February' THEN 2 WHEN 'March' THEN 3
        WHEN 'April' THEN 4 WHEN 'May' THEN 5 WHEN 'June' THEN 6 WHEN 'July' THEN 7
        WHEN 'August' THEN 8 WHEN 'September' THEN 9 WHEN 'October' THEN 10
        WHEN 'November' THEN 11 WHEN 'December' THEN 12 END AS mnum
    FROM demand_history
    WHERE customer_id IS NOT NULL
  ) WHERE mnum IS NOT NULL
),
reqs AS (
  SELECT customer_id, CAST((year - 2015) * 12 + mnum - 11 AS INTEGER) AS period,
         gas, market_domain, sales_cr AS sales, zip_code
  FROM (
    SELECT *, CASE month WHEN 'January' THEN 1 WHEN 'February' THEN 2 WHEN 'March' THEN 3
        WHEN 'April' THEN 4 WHEN 'May' THEN 5 WHEN 'June' THEN 6 WHEN 'July' THEN 7
        WHEN 'August' THEN 8 WHEN 'September' THEN 9 WHEN 'October' THEN 10
        WHEN 'November' THEN 11 WHEN 'December' THEN 12 END AS mnum
    FROM demand_requests WHERE customer_id IS NOT NULL
  ) WHERE mnum IS NOT NULL
),
keys AS (SELECT customer_id, period FROM hist UNION SELECT customer_id, period FROM reqs),
hattr AS (SELECT customer_id, min(gas) AS gas, min(market_domain) AS market_domain,
                 min(sales) AS sales, min(zip_code) AS zip_code FROM hist GROUP BY customer_id),
rattr AS (SELECT customer_id, min(gas) AS gas, min(market_domain) AS market_domain,
                 min(sales) AS sales, min(zip_code) AS zip_code FROM reqs GROUP BY customer_id),
zmode AS (SELECT zip_code FROM demand_requests WHERE zip_code IS NOT NULL
          GROUP BY zip_code ORDER BY count(*) DESC, zip_code LIMIT 1),
attr AS (
  SELECT c.customer_id,
         CASE WHEN h.customer_id IS NOT NULL THEN h.gas ELSE r.gas END AS gas,
         CASE WHEN h.customer_id IS NOT NULL THEN h.market_domain ELSE r.market_domain END AS market_domain,
         CASE WHEN h.customer_id IS NOT NULL THEN h.sales ELSE r.sales END AS sales,
         CASE WHEN h.customer_id IS NOT NULL THEN h.zip_code ELSE r.zip_code END AS zip_code
  FROM (SELECT DISTINCT customer_id FROM keys) c
  LEFT JOIN hattr h ON h.customer_id = c.customer_id
  LEFT JOIN rattr r ON r.customer_id = c.customer_id
)
SELECT k.customer_id, k.period, a.gas, a.market_domain, a.sales,
       CAST(coalesce(a.zip_code, (SELECT zip_code FROM zmode)) AS INTEGER) AS zip_code,
       rk.customer_id IS NOT NULL AS requested,
       rc.customer_id IS NOT NULL AS in_requests,
       hv.volume
FROM keys k
JOIN attr a ON a.customer_id = k.customer_id
LEFT JOIN (SELECT customer_id, period, avg(volume) AS volume FROM hist GROUP BY 1, 2) hv
  ON hv.customer_id = k.customer_id AND hv.period = k.period
LEFT JOIN (SELECT DISTINCT customer_id, period FROM reqs) rk
  ON rk.customer_id = k.customer_id AND rk.period = k.period
LEFT JOIN (SELECT DISTINCT customer_id FROM reqs) rc ON rc.customer_id = k.customer_id
