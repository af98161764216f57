-- Events and distinct users per (country, region, city), NULL as its own value.
WITH ev AS (
  SELECT * FROM export_events
  QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY server_upload_time NULLS LAST) = 1
)
SELECT country, region, city, count(*) AS events, count(DISTINCT user_id) AS users
FROM ev GROUP BY ALL
