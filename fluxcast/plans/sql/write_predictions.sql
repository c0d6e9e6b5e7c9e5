-- uses: _demand_panel
SELECT CAST(row_number() OVER (ORDER BY request_id) - 1 AS BIGINT) AS position,
       (SELECT avg(volume) FROM _demand_panel WHERE volume IS NOT NULL) AS predictions
FROM demand_requests
