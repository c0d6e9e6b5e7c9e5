-- uses: _demand_panel, _clean_sensors
SELECT 'demand' AS kind, request_id AS id, (SELECT avg(volume) FROM _demand_panel WHERE volume IS NOT NULL) AS prediction FROM demand_requests
UNION ALL
SELECT 'power', request_id, (SELECT avg(power) FROM _clean_sensors) FROM plant_requests
