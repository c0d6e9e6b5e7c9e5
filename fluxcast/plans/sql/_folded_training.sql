-- uses: _training_rows
WITH o AS (SELECT *, row_number() OVER (ORDER BY plant_id, ts, reading_id) - 1 AS i, count(*) OVER () AS n FROM _training_rows)
SELECT * EXCLUDE (i, n), CAST(CASE WHEN i < (n % 5) * (n // 5 + 1) THEN i // (n // 5 + 1)
            ELSE (n % 5) + (i - (n % 5) * (n // 5 + 1)) // (n // 5) END AS INTEGER) AS fold FROM o
