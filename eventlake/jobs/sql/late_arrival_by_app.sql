-- Rows, late rows (> 24 h after the event) and longest delay per upload date and project.
WITH l AS (
  SELECT CAST(server_upload_time AS DATE) AS upload_date, app_id,
         (epoch_us(server_upload_time) - epoch_us(event_time)) / 1e6 AS lag
  FROM export_events)
SELECT upload_date, app_id, count(*) AS row_count, count(*) FILTER (WHERE lag > 86400) AS late_rows,
       max(lag) AS max_lag_seconds
FROM l GROUP BY upload_date, app_id
