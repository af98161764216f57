-- Events per ISO day of week (1 = Monday) and hour of day.
WITH ev AS (
  SELECT * FROM export_events
  QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY server_upload_time NULLS LAST) = 1
)
SELECT CAST(isodow(event_time) AS INTEGER) AS day_of_week,
       CAST(hour(event_time) AS INTEGER) AS hour_of_day, count(*) AS events
FROM ev WHERE event_time IS NOT NULL GROUP BY ALL
