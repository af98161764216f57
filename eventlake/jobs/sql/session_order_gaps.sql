-- Sessions whose in-session ordinals are not exactly 1..n.
WITH ev AS (
  SELECT * FROM export_events
  QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY server_upload_time NULLS LAST) = 1
),
s AS (SELECT device_id, session_id, count(*) AS events, count(DISTINCT event_id) AS distinct_orders,
             max(event_id) AS max_order
      FROM ev WHERE session_id IS DISTINCT FROM -1 GROUP BY device_id, session_id)
SELECT * FROM s WHERE distinct_orders <> events OR max_order <> events
