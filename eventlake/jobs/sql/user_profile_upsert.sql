-- Each user's state from their latest event (event time, then upload time, then uuid).
WITH l AS (
  SELECT user_id, event_time, user_properties AS doc, platform, country, city FROM export_events
  WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id
                             ORDER BY event_time DESC NULLS LAST, server_upload_time DESC NULLS LAST, uuid DESC) = 1),
j AS (SELECT *, CASE WHEN json_valid(doc)
                 AND len(json_keys(doc)) = len(list_distinct(json_keys(doc))) THEN doc END AS jd FROM l)
SELECT user_id, event_time AS last_seen,
       json_extract_string(jd, '$."plan"') AS plan, json_extract_string(jd, '$."locale"') AS locale,
       platform, country, city
FROM j
