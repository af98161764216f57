-- Events, devices and users per (platform, os_name, os_version).
WITH ev AS (
  SELECT * FROM export_events
  QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY server_upload_time NULLS LAST) = 1
)
SELECT platform, os_name, os_version, count(*) AS events,
       count(DISTINCT device_id) AS devices, count(DISTINCT user_id) AS users
FROM ev GROUP BY ALL
