-- Distinct (device_type, device_family) pairs with a display name.
SELECT CAST('0x' || substr(md5(CASE WHEN device_type IS NULL THEN 'N' ELSE CAST(length(device_type) AS VARCHAR) || ':' || device_type END), 1, 15) AS BIGINT) AS device_type_id,
       coalesce(device_type, device_family) AS device_name,
       CAST('0x' || substr(md5(CASE WHEN device_family IS NULL THEN 'N' ELSE CAST(length(device_family) AS VARCHAR) || ':' || device_family END), 1, 15) AS BIGINT) AS device_family_id
FROM (SELECT DISTINCT device_type, device_family FROM export_events)
