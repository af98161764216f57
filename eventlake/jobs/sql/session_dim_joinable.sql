-- Distinct sessions keyed by the device dimension's composite key.
SELECT DISTINCT
  session_id,
  user_id,
  CAST('0x' || substr(md5(
    (CASE WHEN os_name IS NULL THEN 'N' ELSE CAST(length(os_name) AS VARCHAR) || ':' || os_name END) || '|' ||
    (CASE WHEN device_type IS NULL THEN 'N' ELSE CAST(length(device_type) AS VARCHAR) || ':' || device_type END) || '|' ||
    (CASE WHEN device_family IS NULL THEN 'N' ELSE CAST(length(device_family) AS VARCHAR) || ':' || device_family END) || '|' ||
    (CASE WHEN os_version IS NULL THEN 'N' ELSE CAST(length(os_version) AS VARCHAR) || ':' || os_version END)
  ), 1, 15) AS BIGINT) AS device_id,
  CAST('0x' || substr(md5(CASE WHEN ip_address IS NULL THEN 'N' ELSE CAST(length(ip_address) AS VARCHAR) || ':' || ip_address END), 1, 15) AS BIGINT) AS location_id
FROM export_events
