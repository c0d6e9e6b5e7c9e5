-- uses: _clean_sensors
-- Power follows straight lines between successive times; each line is cut at the turns of months.
WITH points AS (SELECT plant_id, ts, avg(power) AS rate FROM _clean_sensors GROUP BY 1, 2),
lines AS (
  SELECT *, lead(ts) OVER w AS end_ts, lead(rate) OVER w AS end_rate FROM points WINDOW w AS (PARTITION BY plant_id ORDER BY ts)
),
cut AS (
  SELECT *, unnest(generate_series(date_trunc('month', ts)::TIMESTAMP, end_ts, INTERVAL 1 MONTH)) AS month FROM lines WHERE end_ts IS NOT NULL
),
parts AS (
  SELECT plant_id, month, epoch(least(end_ts, month + INTERVAL 1 MONTH)) - epoch(greatest(ts, month)) AS seconds,
         (epoch(least(end_ts, month + INTERVAL 1 MONTH)) + epoch(greatest(ts, month))) / 2 - epoch(ts) AS middle,
         rate, (end_rate - rate) / (epoch(end_ts) - epoch(ts)) AS slope
  FROM cut
),
used AS (SELECT plant_id, month, sum(seconds) / 3600 AS hours, sum((rate + slope * middle) * seconds) / 3600 AS energy FROM parts GROUP BY 1, 2),
counted AS (SELECT plant_id, date_trunc('month', ts) AS month, count(*) AS readings FROM _clean_sensors GROUP BY 1, 2)
SELECT u.plant_id, CAST(u.month AS DATE) AS month, coalesce(readings, 0) AS readings, hours, energy
FROM used u LEFT JOIN counted c ON c.plant_id = u.plant_id AND c.month = u.month WHERE hours > 0
