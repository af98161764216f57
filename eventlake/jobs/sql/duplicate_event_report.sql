-- Uuids delivered more than once: copies, distinct versions and upload span.
WITH v AS (SELECT *, count(*) AS c FROM export_events GROUP BY ALL)
SELECT uuid, sum(c) AS copies, count(*) AS versions,
       min(server_upload_time) AS first_upload, max(server_upload_time) AS last_upload
FROM v GROUP BY uuid HAVING sum(c) >= 2
