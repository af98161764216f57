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
