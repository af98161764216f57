-- Campaign source, medium and campaign of each user's earliest event.
WITH f AS (
  SELECT user_id, event_time, user_properties AS doc FROM export_events WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id
                             ORDER BY event_time NULLS LAST, uuid, server_upload_time NULLS LAST) = 1),
j AS (SELECT *, CASE WHEN json_valid(doc)
                 AND len(json_keys(doc)) = len(list_distinct(json_keys(doc))) THEN doc END AS jd FROM f)
SELECT user_id, event_time AS first_seen,
       json_extract_string(jd, '$."initial_utm_source"') AS utm_source,
       json_extract_string(jd, '$."initial_utm_medium"') AS utm_medium,
       json_extract_string(jd, '$."initial_utm_campaign"') AS utm_campaign
FROM j
