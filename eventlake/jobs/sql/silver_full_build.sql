-- Row counts of the thirteen silver tables, each built as its own statement states.
SELECT 'fact_events' AS table_name, count(*) AS row_count FROM (
-- Event fact: raw events left-joined to the event-type list by exact name.
-- Keys: first 15 hex digits of md5('<length>:<text>'), or md5('N') for NULL.
SELECT
  e.uuid AS event_id,
  e.event_id AS session_event_order,
  e.session_id,
  el.id AS events_list_id,
  e.event_time,
  CAST('0x' || substr(md5(CASE WHEN e.event_properties IS NULL THEN 'N' ELSE CAST(length(e.event_properties) AS VARCHAR) || ':' || e.event_properties END), 1, 15) AS BIGINT) AS event_properties_id,
  CAST('0x' || substr(md5(CASE WHEN e.user_properties IS NULL THEN 'N' ELSE CAST(length(e.user_properties) AS VARCHAR) || ':' || e.user_properties END), 1, 15) AS BIGINT) AS user_properties_id
FROM export_events AS e
LEFT JOIN event_types AS el ON e.event_type = el.name
)
UNION ALL
SELECT 'dim_event_types' AS table_name, count(*) AS row_count FROM (
-- Event-type dimension: the list renamed, repeats kept.
SELECT id AS events_list_id, name AS event_name FROM event_types
)
UNION ALL
SELECT 'event_properties_flat' AS table_name, count(*) AS row_count FROM (
-- Ten page and element keys of each raw row's property document.
-- Invalid JSON or a repeated top-level key gives NULL in every column.
WITH d AS (
  SELECT event_properties AS doc,
         CASE WHEN event_properties IS NOT NULL AND json_valid(event_properties)
              AND (json_type(event_properties) <> 'OBJECT'
                   OR len(json_keys(event_properties)) = len(list_distinct(json_keys(event_properties))))
         THEN event_properties END AS j
  FROM export_events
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
)
UNION ALL
SELECT 'user_properties_flat' AS table_name, count(*) AS row_count FROM (
-- Seven attribution keys of each raw row's user-property document.
WITH d AS (
  SELECT user_properties AS doc,
         CASE WHEN user_properties IS NOT NULL AND json_valid(user_properties)
              AND (json_type(user_properties) <> 'OBJECT'
                   OR len(json_keys(user_properties)) = len(list_distinct(json_keys(user_properties))))
         THEN user_properties END AS j
  FROM export_events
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
)
UNION ALL
SELECT 'dim_device_family' AS table_name, count(*) AS row_count FROM (
-- Distinct device families with their hashed key.
SELECT CAST('0x' || substr(md5(CASE WHEN device_family IS NULL THEN 'N' ELSE CAST(length(device_family) AS VARCHAR) || ':' || device_family END), 1, 15) AS BIGINT) AS device_family_id, device_family
FROM (SELECT DISTINCT device_family FROM export_events)
)
UNION ALL
SELECT 'dim_device_type' AS table_name, count(*) AS row_count FROM (
-- Distinct (device_type, device_family) pairs with a display name.
SELECT CAST('0x' || substr(md5(CASE WHEN device_type IS NULL THEN 'N' ELSE CAST(length(device_type) AS VARCHAR) || ':' || device_type END), 1, 15) AS BIGINT) AS device_type_id,
       coalesce(device_type, device_family) AS device_name,
       CAST('0x' || substr(md5(CASE WHEN device_family IS NULL THEN 'N' ELSE CAST(length(device_family) AS VARCHAR) || ':' || device_family END), 1, 15) AS BIGINT) AS device_family_id
FROM (SELECT DISTINCT device_type, device_family FROM export_events)
)
UNION ALL
SELECT 'dim_os' AS table_name, count(*) AS row_count FROM (
-- Distinct operating-system names with their hashed key.
SELECT CAST('0x' || substr(md5(CASE WHEN os_name IS NULL THEN 'N' ELSE CAST(length(os_name) AS VARCHAR) || ':' || os_name END), 1, 15) AS BIGINT) AS os_id, os_name
FROM (SELECT DISTINCT os_name FROM export_events)
)
UNION ALL
SELECT 'dim_device' AS table_name, count(*) AS row_count FROM (
-- Distinct device configurations keyed by a composite hash of
-- (os_name, device_type, device_family, os_version).
SELECT
  CAST('0x' || substr(md5(
    (CASE WHEN os_name IS NULL THEN 'N' ELSE CAST(length(os_name) AS VARCHAR) || ':' || os_name END) || '|' ||
    (CASE WHEN device_type IS NULL THEN 'N' ELSE CAST(length(device_type) AS VARCHAR) || ':' || device_type END) || '|' ||
    (CASE WHEN device_family IS NULL THEN 'N' ELSE CAST(length(device_family) AS VARCHAR) || ':' || device_family END) || '|' ||
    (CASE WHEN os_version IS NULL THEN 'N' ELSE CAST(length(os_version) AS VARCHAR) || ':' || os_version END)
  ), 1, 15) AS BIGINT) AS device_id,
  CAST('0x' || substr(md5(CASE WHEN os_name IS NULL THEN 'N' ELSE CAST(length(os_name) AS VARCHAR) || ':' || os_name END), 1, 15) AS BIGINT) AS os_id,
  CAST('0x' || substr(md5(CASE WHEN device_type IS NULL THEN 'N' ELSE CAST(length(device_type) AS VARCHAR) || ':' || device_type END), 1, 15) AS BIGINT) AS device_type_id,
  os_version
FROM (SELECT DISTINCT os_name, device_type, device_family, os_version FROM export_events)
)
UNION ALL
SELECT 'dim_city' AS table_name, count(*) AS row_count FROM (
-- Distinct city names with their hashed key.
SELECT city AS city_name, CAST('0x' || substr(md5(CASE WHEN city IS NULL THEN 'N' ELSE CAST(length(city) AS VARCHAR) || ':' || city END), 1, 15) AS BIGINT) AS city_id
FROM (SELECT DISTINCT city FROM export_events)
)
UNION ALL
SELECT 'dim_country' AS table_name, count(*) AS row_count FROM (
-- Distinct country names with their hashed key.
SELECT country AS country_name, CAST('0x' || substr(md5(CASE WHEN country IS NULL THEN 'N' ELSE CAST(length(country) AS VARCHAR) || ':' || country END), 1, 15) AS BIGINT) AS country_id
FROM (SELECT DISTINCT country FROM export_events)
)
UNION ALL
SELECT 'dim_region' AS table_name, count(*) AS row_count FROM (
-- Distinct region names with their hashed key.
SELECT region AS region_name, CAST('0x' || substr(md5(CASE WHEN region IS NULL THEN 'N' ELSE CAST(length(region) AS VARCHAR) || ':' || region END), 1, 15) AS BIGINT) AS region_id
FROM (SELECT DISTINCT region FROM export_events)
)
UNION ALL
SELECT 'event_locations' AS table_name, count(*) AS row_count FROM (
-- Distinct IP address and place combinations, keyed by a hash of the address.
SELECT CAST('0x' || substr(md5(CASE WHEN ip_address IS NULL THEN 'N' ELSE CAST(length(ip_address) AS VARCHAR) || ':' || ip_address END), 1, 15) AS BIGINT) AS location_id, ip_address,
       CAST('0x' || substr(md5(CASE WHEN city IS NULL THEN 'N' ELSE CAST(length(city) AS VARCHAR) || ':' || city END), 1, 15) AS BIGINT) AS city_id, CAST('0x' || substr(md5(CASE WHEN country IS NULL THEN 'N' ELSE CAST(length(country) AS VARCHAR) || ':' || country END), 1, 15) AS BIGINT) AS country_id, CAST('0x' || substr(md5(CASE WHEN region IS NULL THEN 'N' ELSE CAST(length(region) AS VARCHAR) || ':' || region END), 1, 15) AS BIGINT) AS region_id
FROM (SELECT DISTINCT ip_address, city, country, region FROM export_events)
)
UNION ALL
SELECT 'session_dim' AS table_name, count(*) AS row_count FROM (
-- Distinct sessions; device digest is md5 of the plain concatenation (NULL if any part is NULL).
SELECT DISTINCT
  session_id,
  user_id,
  md5(os_version || device_family || device_type) AS device_id,
  CAST('0x' || substr(md5(CASE WHEN ip_address IS NULL THEN 'N' ELSE CAST(length(ip_address) AS VARCHAR) || ':' || ip_address END), 1, 15) AS BIGINT) AS location_id
FROM export_events
)
