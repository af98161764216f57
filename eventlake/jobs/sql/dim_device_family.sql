-- Distinct device families with their hashed key.
SELECT CAST('0x' || substr(md5(CASE WHEN device_family IS NULL THEN 'N' ELSE CAST(length(device_family) AS VARCHAR) || ':' || device_family END), 1, 15) AS BIGINT) AS device_family_id, device_family
FROM (SELECT DISTINCT device_family FROM export_events)
