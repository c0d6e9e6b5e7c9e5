-- uses: _demand_panel
SELECT customer_id, count(*) AS months, min(period) AS first_period, max(period) AS last_period,
       CAST(max(period) - min(period) + 1 AS INTEGER) AS span,
       CAST(max(period) - min(period) + 1 - count(*) AS INTEGER) AS missing
FROM _demand_panel GROUP BY customer_id
