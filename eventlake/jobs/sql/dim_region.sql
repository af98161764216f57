-- Distinct region names with their hashed key.
SELECT region AS region_name, CAST('0x' || substr(md5(CASE WHEN region IS NULL THEN 'N' ELSE CAST(length(region) AS VARCHAR) || ':' || region END), 1, 15) AS BIGINT) AS region_id
FROM (SELECT DISTINCT region FROM export_events)
