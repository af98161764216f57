-- Rows the key-based refresh inserts and the high-water-mark refresh misses.
WITH target AS (
  SELECT e.uuid AS event_id, e.event_id AS session_event_order, e.session_id,
         el.id AS events_list_id, e.event_time,
         CAST('0x' || substr(md5(CASE WHEN e.event_properties IS NULL THEN 'N' ELSE CAST(length(e.event_properties) AS VARCHAR) || ':' || e.event_properties END), 1, 15) AS BIGINT) AS event_properties_id,
         CAST('0x' || substr(md5(CASE WHEN e.user_properties IS NULL THEN 'N' ELSE CAST(length(e.user_properties) AS VARCHAR) || ':' || e.user_properties END), 1, 15) AS BIGINT) AS user_properties_id
  FROM export_events AS e LEFT JOIN event_types AS el ON e.event_type = el.name
  WHERE e.server_upload_time < TIMESTAMP '2026-09-15 00:00:00'
),
source AS (
  SELECT e.uuid AS event_id, e.event_id AS session_event_order, e.session_id,
         el.id AS events_list_id, e.event_time,
         CAST('0x' || substr(md5(CASE WHEN e.event_properties IS NULL THEN 'N' ELSE CAST(length(e.event_properties) AS VARCHAR) || ':' || e.event_properties END), 1, 15) AS BIGINT) AS event_properties_id,
         CAST('0x' || substr(md5(CASE WHEN e.user_properties IS NULL THEN 'N' ELSE CAST(length(e.user_properties) AS VARCHAR) || ':' || e.user_properties END), 1, 15) AS BIGINT) AS user_properties_id
  FROM export_events AS e LEFT JOIN event_types AS el ON e.event_type = el.name
),
m AS (SELECT max(event_time) AS mark FROM target)
SELECT s.*, CASE WHEN s.event_time IS NULL THEN 'null_time'
                 WHEN s.event_time = m.mark THEN 'tie' ELSE 'late' END AS reason
FROM source AS s, m
WHERE (s.event_id IS NULL OR s.event_id NOT IN (SELECT event_id FROM target WHERE event_id IS NOT NULL))
  AND (s.event_time IS NULL OR m.mark IS NULL OR s.event_time <= m.mark)
