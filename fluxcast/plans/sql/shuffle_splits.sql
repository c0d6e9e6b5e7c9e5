-- uses: _training_rows
WITH s AS (SELECT CAST(unnest(range(0, 5)) AS INTEGER) AS split),
h AS (SELECT s.split, t.reading_id, CAST(('0x' || substr(md5('2018:' || CAST(s.split AS VARCHAR) || ':' || CAST(t.reading_id AS VARCHAR)), 1, 15)) AS BIGINT) AS h
      FROM s, _training_rows t),
r AS (SELECT *, row_number() OVER (PARTITION BY split ORDER BY h, reading_id) - 1 AS rk, count(*) OVER (PARTITION BY split) AS n FROM h)
SELECT split, reading_id, CASE WHEN rk < floor(0.6 * n + 0.5) THEN 'train'
  WHEN rk < floor(0.6 * n + 0.5) + floor(0.3 * n + 0.5) THEN 'test' ELSE 'unused' END AS part FROM r
