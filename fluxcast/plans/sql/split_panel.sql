-- uses: _dense_panel
WITH asked AS (SELECT DISTINCT customer_id FROM demand_requests)
SELECT d.customer_id, d.period,
       CASE WHEN d.period < 19 OR a.customer_id IS NULL THEN 'train' ELSE 'test' END AS part,
       CASE WHEN d.period < 19 OR a.customer_id IS NULL THEN d.volume END AS volume
FROM _dense_panel d LEFT JOIN asked a ON a.customer_id = d.customer_id
