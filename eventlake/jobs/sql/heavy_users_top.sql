-- Twenty users with the most events and their share of all events.
WITH ev AS (
  SELECT * FROM export_events
  QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY server_upload_time NULLS LAST) = 1
),
per AS (SELECT user_id, count(*) AS events FROM ev WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY events DESC, user_id) AS INTEGER) AS rank, user_id, events,
       events / (SELECT count(*) FROM ev) AS share
FROM per ORDER BY events DESC, user_id LIMIT 20
