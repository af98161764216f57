-- Distinct IP address and place combinations, keyed by a hash of the address.
SELECT CAST('0x' || substr(md5(CASE WHEN ip_address IS NULL THEN 'N' ELSE CAST(length(ip_address) AS VARCHAR) || ':' || ip_address END), 1, 15) AS BIGINT) AS location_id, ip_address,
       CAST('0x' || substr(md5(CASE WHEN city IS NULL THEN 'N' ELSE CAST(length(city) AS VARCHAR) || ':' || city END), 1, 15) AS BIGINT) AS city_id, CAST('0x' || substr(md5(CASE WHEN country IS NULL THEN 'N' ELSE CAST(length(country) AS VARCHAR) || ':' || country END), 1, 15) AS BIGINT) AS country_id, CAST('0x' || substr(md5(CASE WHEN region IS NULL THEN 'N' ELSE CAST(length(region) AS VARCHAR) || ':' || region END), 1, 15) AS BIGINT) AS region_id
FROM (SELECT DISTINCT ip_address, city, country, region FROM export_events)
