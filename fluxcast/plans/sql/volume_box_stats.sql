-- uses: _demand_panel
WITH l AS (
  SELECT 'market_domain' AS attribute, market_domain AS value, volume FROM _demand_panel
  WHERE volume IS NOT NULL AND market_domain IS NOT NULL
  UNION ALL
  SELECT 'gas', gas, volume FROM _demand_panel WHERE volume IS NOT NULL AND gas IS NOT NULL
),
q AS (
  SELECT attribute, value, count(*) AS rows, quantile_cont(volume, 0.25) AS q1,
         quantile_cont(volume, 0.5) AS median, quantile_cont(volume, 0.75) AS q3
  FROM l GROUP BY attribute, value
)
SELECT q.attribute, q.value, q.rows, q.q1, q.median, q.q3,
       min(l.volume) FILTER (WHERE l.volume >= q.q1 - 1.5 * (q.q3 - q.q1)) AS low_whisker,
       max(l.volume) FILTER (WHERE l.volume <= q.q3 + 1.5 * (q.q3 - q.q1)) AS high_whisker,
       count(*) FILTER (WHERE l.volume < q.q1 - 1.5 * (q.q3 - q.q1)
                           OR l.volume > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN l ON l.attribute = q.attribute AND l.value = q.value
GROUP BY q.attribute, q.value, q.rows, q.q1, q.median, q.q3
