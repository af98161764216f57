-- Distinct city names with their hashed key.
SELECT city AS city_name, CAST('0x' || substr(md5(CASE WHEN city IS NULL THEN 'N' ELSE CAST(length(city) AS VARCHAR) || ':' || city END), 1, 15) AS BIGINT) AS city_id
FROM (SELECT DISTINCT city FROM export_events)
