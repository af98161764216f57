-- One row per tracked session (device, session id).
WITH ev AS (
  SELECT * FROM export_events
  QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY server_upload_time NULLS LAST) = 1
),
ss AS (SELECT device_id, session_id, min(user_id) AS user_id, min(app_id) AS app_id,
              min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS events,
              (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6 AS duration_seconds
       FROM ev WHERE session_id IS DISTINCT FROM -1 AND event_time IS NOT NULL GROUP BY device_id, session_id)
SELECT * FROM ss
