-- Lines and distinct members written per export day.
WITH d AS (
  SELECT archive_name, member_path, line_no, any_value(value) AS value
  FROM landed_lines WHERE member_path LIKE '%.gz'
  GROUP BY ALL HAVING NOT regexp_full_match(any_value(value), '[\s\p{Z}\x{0B}\x{85}]*'))
SELECT strptime(regexp_extract(archive_name, 'exp(\d{8})T00\.zip$', 1), '%Y%m%d')::DATE AS export_date,
       count(*) AS records, count(DISTINCT member_path) AS members
FROM d GROUP BY 1
