-- Devices whose median clock skew is at least one minute either way.
WITH ev AS (
  SELECT * FROM export_events
  QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY server_upload_time NULLS LAST) = 1
),
s AS (SELECT device_id, (epoch_us(client_event_time) - epoch_us(event_time)) / 1e6 AS skew FROM ev
      WHERE device_id IS NOT NULL AND event_time IS NOT NULL AND client_event_time IS NOT NULL)
SELECT device_id, count(*) AS events, CAST(median(skew) AS DOUBLE) AS median_skew_seconds
FROM s GROUP BY device_id HAVING abs(median(skew)) >= 60
