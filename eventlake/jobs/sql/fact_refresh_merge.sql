-- Fact rows the key-based refresh inserts: source rows whose event_id the
-- stand-in target (rows uploaded before 2026-09-15) does not hold.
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
)
SELECT * FROM source
WHERE event_id IS NULL OR event_id NOT IN (SELECT event_id FROM target WHERE event_id IS NOT NULL)
