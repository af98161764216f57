-- Ten page and element keys per distinct property document.
-- Invalid JSON or a repeated top-level key gives NULL in every column.
WITH d AS (
  SELECT event_properties AS doc,
         CASE WHEN event_properties IS NOT NULL AND json_valid(event_properties)
              AND (json_type(event_properties) <> 'OBJECT'
                   OR len(json_keys(event_properties)) = len(list_distinct(json_keys(event_properties))))
         THEN event_properties END AS j
  FROM (SELECT DISTINCT event_properties FROM export_events)
)
SELECT
  CAST('0x' || substr(md5(CASE WHEN doc IS NULL THEN 'N' ELSE CAST(length(doc) AS VARCHAR) || ':' || doc END), 1, 15) AS BIGINT) AS event_properties_id,
  json_extract_string(j, '$."[Tracker] Page URL"') AS page_url,
  json_extract_string(j, '$."referrer"') AS referrer,
  CASE json_type(j, '$."[Tracker] Page Counter"')
      WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(j, '$."[Tracker] Page Counter"') AS BIGINT)
      WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(j, '$."[Tracker] Page Counter"') AS BIGINT)
      WHEN 'DOUBLE' THEN TRY_CAST(round(CAST(json_extract_string(j, '$."[Tracker] Page Counter"') AS DOUBLE)) AS BIGINT)
      WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(j, '$."[Tracker] Page Counter"'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$."[Tracker] Page Counter"') AS BIGINT) END
    END AS page_counter,
  json_extract_string(j, '$."[Tracker] Page Domain"') AS page_domain,
  json_extract_string(j, '$."[Tracker] Page Path"') AS page_path,
  json_extract_string(j, '$."[Tracker] Page Title"') AS page_title,
  json_extract_string(j, '$."[Tracker] Page Location"') AS page_location,
  json_extract_string(j, '$."referring_domain"') AS referring_domain,
  json_extract_string(j, '$."[Tracker] Element Text"') AS element_text,
  json_extract_string(j, '$."video_url"') AS video_url
FROM d
