-- Distinct uuids per event hour and event type.
WITH ev AS (
  SELECT * FROM export_events
  QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY server_upload_time NULLS LAST) = 1
)
SELECT date_trunc('hour', event_time) AS window_start, event_type, count(*) AS events
FROM ev GROUP BY ALL
