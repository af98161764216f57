-- Seven attribution keys per distinct user-property document.
WITH d AS (
  SELECT user_properties AS doc,
         CASE WHEN user_properties IS NOT NULL AND json_valid(user_properties)
              AND (json_type(user_properties) <> 'OBJECT'
                   OR len(json_keys(user_properties)) = len(list_distinct(json_keys(user_properties))))
         THEN user_properties END AS j
  FROM (SELECT DISTINCT user_properties FROM export_events)
)
SELECT
  CAST('0x' || substr(md5(CASE WHEN doc IS NULL THEN 'N' ELSE CAST(length(doc) AS VARCHAR) || ':' || doc END), 1, 15) AS BIGINT) AS up_id,
  json_extract_string(j, '$."initial_utm_medium"') AS initial_utm_medium,
  json_extract_string(j, '$."initial_referring_domain"') AS initial_referring_domain,
  json_extract_string(j, '$."initial_utm_campaign"') AS initial_utm_campaign,
  json_extract_string(j, '$."referrer"') AS referrer,
  json_extract_string(j, '$."initial_utm_source"') AS initial_utm_source,
  json_extract_string(j, '$."initial_referrer"') AS initial_referrer,
  json_extract_string(j, '$."referring_domain"') AS referring_domain
FROM d
