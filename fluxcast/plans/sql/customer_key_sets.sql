WITH h AS (SELECT customer_id, count(*) AS n FROM demand_history WHERE customer_id IS NOT NULL GROUP BY customer_id),
r AS (SELECT customer_id, count(*) AS n FROM demand_requests WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT coalesce(h.customer_id, r.customer_id) AS customer_id,
       CASE WHEN r.customer_id IS NULL THEN 'history_only' WHEN h.customer_id IS NULL THEN 'requests_only' ELSE 'both' END AS side,
       coalesce(h.n, 0) AS history_rows, coalesce(r.n, 0) AS request_rows
FROM h FULL OUTER JOIN r ON h.customer_id = r.customer_id
