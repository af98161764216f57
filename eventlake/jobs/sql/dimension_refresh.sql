-- Lookup-dimension values first seen in rows uploaded on or after 2026-09-15.
SELECT 'device_family' AS dimension, a.device_family AS value
FROM (SELECT DISTINCT device_family FROM export_events) AS a
WHERE NOT EXISTS (SELECT 1 FROM export_events AS b
                  WHERE b.server_upload_time < TIMESTAMP '2026-09-15 00:00:00'
                    AND b.device_family IS NOT DISTINCT FROM a.device_family)
UNION ALL
SELECT 'os' AS dimension, a.os_name AS value
FROM (SELECT DISTINCT os_name FROM export_events) AS a
WHERE NOT EXISTS (SELECT 1 FROM export_events AS b
                  WHERE b.server_upload_time < TIMESTAMP '2026-09-15 00:00:00'
                    AND b.os_name IS NOT DISTINCT FROM a.os_name)
UNION ALL
SELECT 'city' AS dimension, a.city AS value
FROM (SELECT DISTINCT city FROM export_events) AS a
WHERE NOT EXISTS (SELECT 1 FROM export_events AS b
                  WHERE b.server_upload_time < TIMESTAMP '2026-09-15 00:00:00'
                    AND b.city IS NOT DISTINCT FROM a.city)
UNION ALL
SELECT 'country' AS dimension, a.country AS value
FROM (SELECT DISTINCT country FROM export_events) AS a
WHERE NOT EXISTS (SELECT 1 FROM export_events AS b
                  WHERE b.server_upload_time < TIMESTAMP '2026-09-15 00:00:00'
                    AND b.country IS NOT DISTINCT FROM a.country)
UNION ALL
SELECT 'region' AS dimension, a.region AS value
FROM (SELECT DISTINCT region FROM export_events) AS a
WHERE NOT EXISTS (SELECT 1 FROM export_events AS b
                  WHERE b.server_upload_time < TIMESTAMP '2026-09-15 00:00:00'
                    AND b.region IS NOT DISTINCT FROM a.region)
