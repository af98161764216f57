-- Events (earliest copy per uuid) and distinct users per day and event type.
WITH ev AS (
  SELECT * FROM export_events
  QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY server_upload_time NULLS LAST) = 1
)
SELECT CAST(event_time AS DATE) AS event_date, event_type,
       count(*) AS events, count(DISTINCT user_id) AS users
FROM ev GROUP BY ALL
