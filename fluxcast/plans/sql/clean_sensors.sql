-- uses: _clean_sensors
SELECT * FROM _clean_sensors
