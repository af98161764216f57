-- Sessions reaching page view, then add-to-cart, then purchase, per project.
WITH ev AS (
  SELECT * FROM export_events
  QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY server_upload_time NULLS LAST) = 1
),
e AS (SELECT * FROM ev WHERE device_id IS NOT NULL AND session_id IS DISTINCT FROM -1),
s1 AS (SELECT device_id, session_id, min(app_id) AS app_id,
              min(event_time) FILTER (WHERE event_type = '[Tracker] Page Viewed') AS t1
       FROM e GROUP BY device_id, session_id
       HAVING count(*) FILTER (WHERE event_type = '[Tracker] Page Viewed') > 0),
s2 AS (SELECT s1.device_id, s1.session_id, min(e.event_time) AS t2
       FROM s1 JOIN e ON e.device_id = s1.device_id AND e.session_id = s1.session_id
       WHERE e.event_type = 'add_to_cart' AND e.event_time >= s1.t1 GROUP BY 1, 2),
s3 AS (SELECT DISTINCT s2.device_id, s2.session_id
       FROM s2 JOIN e ON e.device_id = s2.device_id AND e.session_id = s2.session_id
       WHERE e.event_type = 'purchase_completed' AND e.event_time >= s2.t2),
f AS (SELECT s1.app_id, s2.t2 IS NOT NULL AS r2, s3.session_id IS NOT NULL AS r3
      FROM s1 LEFT JOIN s2 USING (device_id, session_id) LEFT JOIN s3 USING (device_id, session_id))
SELECT app_id, CAST(step AS INTEGER) AS step,
       CASE step WHEN 1 THEN count(*) WHEN 2 THEN count(*) FILTER (WHERE r2)
                 ELSE count(*) FILTER (WHERE r3) END AS sessions
FROM f, (VALUES (1), (2), (3)) s(step)
GROUP BY app_id, step
