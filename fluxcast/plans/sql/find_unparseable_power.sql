SELECT power AS power_text, count(*) AS rows, count(DISTINCT plant_id) AS plants
FROM plant_sensors WHERE power IS NOT NULL AND TRY_CAST(trim(power) AS DOUBLE) IS NULL
GROUP BY power
