-- uses: _demand_panel
WITH c AS (SELECT customer_id, count(*) AS rows FROM _demand_panel GROUP BY customer_id),
s AS (SELECT 'sparse' AS kind, CAST(row_number() OVER (ORDER BY rows, customer_id) AS INTEGER) AS rank,
             CAST(customer_id AS VARCHAR) AS value, rows FROM c ORDER BY rows, customer_id LIMIT 10),
zh AS (SELECT 'zip_mode_history' AS kind, 1 AS rank, CAST(zip_code AS VARCHAR) AS value, count(*) AS rows
       FROM demand_history WHERE zip_code IS NOT NULL GROUP BY zip_code ORDER BY count(*) DESC, zip_code LIMIT 1),
zr AS (SELECT 'zip_mode_requests' AS kind, 1 AS rank, CAST(zip_code AS VARCHAR) AS value, count(*) AS rows
       FROM demand_requests WHERE zip_code IS NOT NULL GROUP BY zip_code ORDER BY count(*) DESC, zip_code LIMIT 1)
SELECT * FROM s UNION ALL SELECT * FROM zh UNION ALL SELECT * FROM zr
