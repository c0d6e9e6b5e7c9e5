-- uses: _clean_sensors
WITH s AS (SELECT count(power) AS n, stddev_samp(power) AS sd, min(power) AS lo, max(power) AS hi FROM _clean_sensors),
p AS (SELECT CAST(unnest(range(0, 200)) AS INTEGER) AS point),
t AS (SELECT p.point, s.lo + p.point * ((s.hi - s.lo) / 199) AS t, 1.06 * s.sd * pow(CAST(s.n AS DOUBLE), -0.2) AS h, s.n FROM p, s)
SELECT t.point, t.t, sum(exp(-((t.t - c.power) / t.h) * ((t.t - c.power) / t.h) / 2)) / (t.n * t.h * sqrt(2 * pi())) AS density
FROM t, _clean_sensors c GROUP BY t.point, t.t, t.h, t.n
