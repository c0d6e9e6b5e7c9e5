-- uses: _demand_panel
-- Labelled rows numbered in (customer_id, period) order, five contiguous folds, long per column.
WITH e AS (
  SELECT *, row_number() OVER (ORDER BY customer_id, period) - 1 AS i, count(*) OVER () AS n
  FROM _demand_panel WHERE volume IS NOT NULL
),
f AS (
  SELECT *, CAST(CASE WHEN i < (n % 5) * (n // 5 + 1) THEN i // (n // 5 + 1)
              ELSE (n % 5) + (i - (n % 5) * (n // 5 + 1)) // (n // 5) END AS INTEGER) AS fold
  FROM e
)
SELECT customer_id, period, fold, volume, 'gas' AS column_name, gas AS key FROM f
UNION ALL SELECT customer_id, period, fold, volume, 'market_domain', market_domain FROM f
UNION ALL SELECT customer_id, period, fold, volume, 'zip_code', CAST(zip_code AS VARCHAR) FROM f
UNION ALL SELECT customer_id, period, fold, volume, 'customer_id', CAST(customer_id AS VARCHAR) FROM f
UNION ALL SELECT customer_id, period, fold, volume, 'period', CAST(period AS VARCHAR) FROM f
