-- Distinct country names with their hashed key.
SELECT country AS country_name, CAST('0x' || substr(md5(CASE WHEN country IS NULL THEN 'N' ELSE CAST(length(country) AS VARCHAR) || ':' || country END), 1, 15) AS BIGINT) AS country_id
FROM (SELECT DISTINCT country FROM export_events)
