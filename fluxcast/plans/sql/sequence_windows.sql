-- uses: _filled_panel
SELECT f.customer_id, f.period, [
  [s0.volume_filled, s0.sales],
  [s1.volume_filled, s1.sales],
  [s2.volume_filled, s2.sales],
  [s3.volume_filled, s3.sales],
  [s4.volume_filled, s4.sales],
  [s5.volume_filled, s5.sales],
  [s6.volume_filled, s6.sales],
  [s7.volume_filled, s7.sales],
  [s8.volume_filled, s8.sales]
] AS steps
FROM _filled_panel f
LEFT JOIN _filled_panel s0 ON s0.customer_id = f.customer_id AND s0.period = f.period - 9
LEFT JOIN _filled_panel s1 ON s1.customer_id = f.customer_id AND s1.period = f.period - 8
LEFT JOIN _filled_panel s2 ON s2.customer_id = f.customer_id AND s2.period = f.period - 7
LEFT JOIN _filled_panel s3 ON s3.customer_id = f.customer_id AND s3.period = f.period - 6
LEFT JOIN _filled_panel s4 ON s4.customer_id = f.customer_id AND s4.period = f.period - 5
LEFT JOIN _filled_panel s5 ON s5.customer_id = f.customer_id AND s5.period = f.period - 4
LEFT JOIN _filled_panel s6 ON s6.customer_id = f.customer_id AND s6.period = f.period - 3
LEFT JOIN _filled_panel s7 ON s7.customer_id = f.customer_id AND s7.period = f.period - 2
LEFT JOIN _filled_panel s8 ON s8.customer_id = f.customer_id AND s8.period = f.period - 1
WHERE f.period >= 9
