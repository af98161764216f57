-- Distinct sessions; device digest is md5 of the plain concatenation (NULL if any part is NULL).
SELECT DISTINCT
  session_id,
  user_id,
  md5(os_version || device_family || device_type) AS device_id,
  CAST('0x' || substr(md5(CASE WHEN ip_address IS NULL THEN 'N' ELSE CAST(length(ip_address) AS VARCHAR) || ':' || ip_address END), 1, 15) AS BIGINT) AS location_id
FROM export_events
