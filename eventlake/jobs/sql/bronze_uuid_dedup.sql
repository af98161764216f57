-- Earliest-received copy of each uuid.
SELECT * FROM export_events
QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY server_upload_time NULLS LAST) = 1
