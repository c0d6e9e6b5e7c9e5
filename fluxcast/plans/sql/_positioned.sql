-- uses: _clean_sensors
SELECT *, row_number() OVER (PARTITION BY plant_id ORDER BY ts, reading_id) - 1 AS position FROM _clean_sensors
