-- uses: _demand_panel
WITH c AS (
  SELECT customer_id, count(*) AS months, min(period) AS f, max(period) AS l,
         max(period) - min(period) + 1 - count(*) AS missing
  FROM _demand_panel GROUP BY customer_id
)
SELECT count(*) AS customers, CAST(coalesce(sum(months), 0) AS BIGINT) AS rows,
       CAST(coalesce(sum(missing), 0) AS BIGINT) AS missing,
       count(*) FILTER (WHERE missing > 0) AS with_gaps,
       count(*) FILTER (WHERE f > 0) AS late_start,
       count(*) FILTER (WHERE l < 26) AS early_end,
       count(*) FILTER (WHERE months = 27) AS "full"
FROM c
