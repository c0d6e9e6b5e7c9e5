-- uses: _encodings_all, _dense_panel, select_encoding
-- The chosen encoding of each category column, 1 to 9 months earlier.
WITH best AS (SELECT column_name, scheme FROM select_encoding WHERE chosen),
v AS (
  SELECT e.customer_id, e.period, e.column_name,
         CASE b.scheme WHEN 'kfold' THEN e.kfold WHEN 'loo' THEN e.loo WHEN 'smoothed' THEN e.smoothed ELSE e.expanding END AS v
  FROM _encodings_all e JOIN best b USING (column_name)
),
m AS (
  SELECT d.customer_id, d.period, b.column_name, b.scheme, v.v
  FROM _dense_panel d CROSS JOIN best b
  LEFT JOIN v ON v.customer_id = d.customer_id AND v.period = d.period AND v.column_name = b.column_name
),
l AS (
  SELECT customer_id, period, column_name, scheme,
         lag(v, 1) OVER w AS lag_1, lag(v, 2) OVER w AS lag_2, lag(v, 3) OVER w AS lag_3,
         lag(v, 4) OVER w AS lag_4, lag(v, 5) OVER w AS lag_5, lag(v, 6) OVER w AS lag_6,
         lag(v, 7) OVER w AS lag_7, lag(v, 8) OVER w AS lag_8, lag(v, 9) OVER w AS lag_9
  FROM m WINDOW w AS (PARTITION BY customer_id, column_name ORDER BY period)
)
SELECT * FROM l WHERE period >= 9
