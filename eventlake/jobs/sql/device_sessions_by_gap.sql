-- Device sessions split at gaps of more than 30 minutes, rebuilt from all events.
WITH ev AS (
  SELECT * FROM export_events
  QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY server_upload_time NULLS LAST) = 1
),
g AS (SELECT uuid, device_id, event_time,
             CASE WHEN lag(event_time) OVER w IS NULL
                    OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000
                  THEN 1 ELSE 0 END AS is_start
      FROM ev WHERE device_id IS NOT NULL AND event_time IS NOT NULL
      WINDOW w AS (PARTITION BY device_id ORDER BY event_time, uuid)),
n AS (SELECT *, sum(is_start) OVER (PARTITION BY device_id ORDER BY event_time, uuid
                                    ROWS UNBOUNDED PRECEDING) AS session_no FROM g)
SELECT device_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS events
FROM n GROUP BY device_id, session_no
