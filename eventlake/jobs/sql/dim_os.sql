-- Distinct operating-system names with their hashed key.
SELECT CAST('0x' || substr(md5(CASE WHEN os_name IS NULL THEN 'N' ELSE CAST(length(os_name) AS VARCHAR) || ':' || os_name END), 1, 15) AS BIGINT) AS os_id, os_name
FROM (SELECT DISTINCT os_name FROM export_events)
