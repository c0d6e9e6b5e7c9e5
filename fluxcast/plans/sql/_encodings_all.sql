-- uses: _encoding_rows
-- The four target encodings of every labelled row and category column.
WITH g AS (SELECT avg(volume) AS g FROM _encoding_rows WHERE column_name = 'gas'),
cf AS (SELECT column_name, key, fold, sum(volume) AS s, count(*) AS n FROM _encoding_rows GROUP BY ALL),
c AS (SELECT column_name, key, sum(volume) AS s, count(*) AS n FROM _encoding_rows GROUP BY ALL),
pr AS (
  SELECT customer_id, period, column_name,
         coalesce(sum(volume) OVER w, 0) AS prior_sum, count(volume) OVER w AS prior_count
  FROM _encoding_rows
  WINDOW w AS (PARTITION BY column_name, key ORDER BY customer_id, period
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT r.customer_id, r.period, r.column_name, r.fold, r.volume,
       CASE WHEN c.n - cf.n > 0 THEN (c.s - cf.s) / (c.n - cf.n) ELSE g.g END AS kfold,
       CASE WHEN c.n > 1 THEN (c.s - r.volume) / (c.n - 1) ELSE g.g END AS loo,
       (c.s + 50 * g.g) / (c.n + 50) AS smoothed,
       CASE WHEN pr.prior_count > 0 THEN pr.prior_sum / pr.prior_count ELSE g.g END AS expanding,
       pr.prior_sum, pr.prior_count
FROM _encoding_rows r CROSS JOIN g
JOIN c ON c.column_name = r.column_name AND c.key IS NOT DISTINCT FROM r.key
JOIN cf ON cf.column_name = r.column_name AND cf.key IS NOT DISTINCT FROM r.key AND cf.fold = r.fold
JOIN pr ON pr.customer_id = r.customer_id AND pr.period = r.period AND pr.column_name = r.column_name
