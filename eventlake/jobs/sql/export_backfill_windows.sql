-- Days between the first and last run's target day with no saved archive.
WITH b AS (SELECT CAST(min(log_time) AS DATE) - 1 AS lo, CAST(max(log_time) AS DATE) - 1 AS hi FROM extract_log),
days AS (SELECT CAST(g AS DATE) AS d FROM b, generate_series(lo, hi, INTERVAL 1 DAY) t(g)),
got AS (SELECT DISTINCT strptime(regexp_extract(log_item, 'exp(\d{8})T00\.zip$', 1), '%Y%m%d')::DATE AS d
        FROM extract_log
        WHERE log_description = 'File created' AND regexp_matches(log_item, 'exp\d{8}T00\.zip$'))
SELECT d AS window_day, strftime(d, '%Y%m%d') || 'T00' AS start_stamp,
       strftime(d, '%Y%m%d') || 'T23' AS end_stamp,
       'exp' || strftime(d, '%Y%m%d') || 'T00.zip' AS archive_name
FROM days WHERE d NOT IN (SELECT d FROM got)
