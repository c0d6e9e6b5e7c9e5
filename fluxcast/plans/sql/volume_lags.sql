-- uses: _demand_panel
SELECT p.customer_id, p.period,
  l1.volume AS lag_1,
  l2.volume AS lag_2,
  l3.volume AS lag_3,
  l4.volume AS lag_4,
  l5.volume AS lag_5,
  l6.volume AS lag_6,
  l7.volume AS lag_7,
  l8.volume AS lag_8,
  l9.volume AS lag_9
FROM _demand_panel p
LEFT JOIN _demand_panel l1 ON l1.customer_id = p.customer_id AND l1.period = p.period - 1
LEFT JOIN _demand_panel l2 ON l2.customer_id = p.customer_id AND l2.period = p.period - 2
LEFT JOIN _demand_panel l3 ON l3.customer_id = p.customer_id AND l3.period = p.period - 3
LEFT JOIN _demand_panel l4 ON l4.customer_id = p.customer_id AND l4.period = p.period - 4
LEFT JOIN _demand_panel l5 ON l5.customer_id = p.customer_id AND l5.period = p.period - 5
LEFT JOIN _demand_panel l6 ON l6.customer_id = p.customer_id AND l6.period = p.period - 6
LEFT JOIN _demand_panel l7 ON l7.customer_id = p.customer_id AND l7.period = p.period - 7
LEFT JOIN _demand_panel l8 ON l8.customer_id = p.customer_id AND l8.period = p.period - 8
LEFT JOIN _demand_panel l9 ON l9.customer_id = p.customer_id AND l9.period = p.period - 9
