-- uses: _demand_panel
WITH v AS (
  SELECT 'linear' AS scale, volume AS x FROM _demand_panel WHERE volume IS NOT NULL
  UNION ALL
  SELECT 'log', ln(1 + volume) FROM _demand_panel WHERE volume IS NOT NULL
),
s AS (
  SELECT scale, min(x) AS lo, max(x) AS hi, count(*) AS total, (max(x) - min(x)) / 20 AS width
  FROM v WHERE x IS NOT NULL GROUP BY scale
),
grid AS (SELECT *, unnest(range(0, CASE WHEN width > 0 THEN 20 ELSE 1 END)) AS bin FROM s),
c AS (
  SELECT v.scale, CASE WHEN s.width > 0 THEN least(floor((v.x - s.lo) / s.width), 19) ELSE 0 END AS bin,
         count(*) AS rows
  FROM v JOIN s ON s.scale = v.scale WHERE v.x IS NOT NULL GROUP BY ALL
)
SELECT g.scale, CAST(g.bin AS INTEGER) AS bin, g.lo + g.bin * g.width AS lo,
       g.lo + (g.bin + 1) * g.width AS hi, coalesce(c.rows, 0) AS rows,
       CASE WHEN g.width > 0 THEN coalesce(c.rows, 0) / (g.total * g.width) END AS density
FROM grid g LEFT JOIN c ON c.scale = g.scale AND c.bin = g.bin
