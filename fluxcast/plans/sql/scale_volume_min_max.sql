-- uses: _demand_panel
WITH l AS (SELECT * FROM _demand_panel WHERE volume IS NOT NULL),
s AS (SELECT min(volume) AS lo, CASE WHEN max(volume) - min(volume) = 0 THEN 1 ELSE max(volume) - min(volume) END AS w FROM l)
SELECT customer_id, period, (volume - lo) / w AS scaled, ((volume - lo) / w) * w + lo AS restored FROM l, s
