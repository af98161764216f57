-- Per window day: archive saved, unpacked, members copied and failed attempts.
WITH r AS (SELECT DISTINCT * FROM extract_log),
t AS (
  SELECT *,
    coalesce(
      CASE WHEN regexp_matches(log_item, 'exp\d{8}T00\.zip$')
           THEN strptime(regexp_extract(log_item, 'exp(\d{8})T00\.zip$', 1), '%Y%m%d')::DATE END,
      CASE WHEN regexp_matches(log_item, '_\d{4}-\d{2}-\d{2}_')
           THEN CAST(regexp_extract(log_item, '_(\d{4}-\d{2}-\d{2})_', 1) AS DATE) END,
      CASE WHEN log_item = 'Error' AND regexp_matches(coalesce(log_description, ''), 'start=\d{8}T00')
           THEN strptime(regexp_extract(log_description, 'start=(\d{8})T00', 1), '%Y%m%d')::DATE END
    ) AS window_day,
    regexp_matches(log_item, 'exp\d{8}T00\.zip$') AS is_archive
  FROM r)
SELECT window_day,
       coalesce(bool_or(is_archive AND log_description = 'File created'), false) AS archived,
       coalesce(bool_or(is_archive AND log_description = 'Zip extracted'), false) AS extracted,
       count(DISTINCT log_item) FILTER (WHERE log_description = 'File copied') AS members_copied,
       count(*) FILTER (WHERE log_item = 'Error') AS errors
FROM t WHERE window_day IS NOT NULL GROUP BY window_day
