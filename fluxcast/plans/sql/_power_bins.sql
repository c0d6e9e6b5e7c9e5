-- uses: _clean_sensors
SELECT *, CAST((CASE WHEN power >= (10110 + 0 * (1230.0 / 9)) THEN 1 ELSE 0 END + CASE WHEN power >= (10110 + 1 * (1230.0 / 9)) THEN 1 ELSE 0 END + CASE WHEN power >= (10110 + 2 * (1230.0 / 9)) THEN 1 ELSE 0 END + CASE WHEN power >= (10110 + 3 * (1230.0 / 9)) THEN 1 ELSE 0 END + CASE WHEN power >= (10110 + 4 * (1230.0 / 9)) THEN 1 ELSE 0 END + CASE WHEN power >= (10110 + 5 * (1230.0 / 9)) THEN 1 ELSE 0 END + CASE WHEN power >= (10110 + 6 * (1230.0 / 9)) THEN 1 ELSE 0 END + CASE WHEN power >= (10110 + 7 * (1230.0 / 9)) THEN 1 ELSE 0 END + CASE WHEN power >= (10110 + 8 * (1230.0 / 9)) THEN 1 ELSE 0 END + CASE WHEN power >= 11340.0 THEN 1 ELSE 0 END) AS INTEGER) AS bin FROM _clean_sensors
