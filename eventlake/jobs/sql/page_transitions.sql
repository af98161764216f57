-- Consecutive page-view pairs within sessions.
WITH ev AS (
  SELECT * FROM export_events
  QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY server_upload_time NULLS LAST) = 1
),
v AS (SELECT device_id, session_id, event_time, event_id, uuid,
             CASE WHEN json_valid(event_properties)
            AND len(json_keys(event_properties)) = len(list_distinct(json_keys(event_properties)))
       THEN json_extract_string(event_properties, '$."[Tracker] Page Path"') END AS path
      FROM ev WHERE event_type = '[Tracker] Page Viewed' AND session_id IS DISTINCT FROM -1),
p AS (SELECT path AS from_path,
             lead(path) OVER (PARTITION BY device_id, session_id ORDER BY event_time, event_id, uuid) AS to_path
      FROM v)
SELECT from_path, to_path, count(*) AS transitions
FROM p WHERE from_path IS NOT NULL AND to_path IS NOT NULL GROUP BY ALL
