-- uses: _demand_panel
SELECT customer_id, period, CASE WHEN period <= 13 THEN 'train' ELSE 'valid' END AS part
FROM _demand_panel WHERE volume IS NOT NULL AND period <= 18
