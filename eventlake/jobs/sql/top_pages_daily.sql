-- Ten most viewed page paths per day.
WITH ev AS (
  SELECT * FROM export_events
  QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY server_upload_time NULLS LAST) = 1
),
v AS (SELECT CAST(event_time AS DATE) AS event_date, CASE WHEN json_valid(event_properties)
            AND len(json_keys(event_properties)) = len(list_distinct(json_keys(event_properties)))
       THEN json_extract_string(event_properties, '$."[Tracker] Page Path"') END AS page_path
      FROM ev WHERE event_type = '[Tracker] Page Viewed'),
c AS (SELECT event_date, page_path, count(*) AS views FROM v WHERE page_path IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY event_date ORDER BY views DESC, page_path) AS INTEGER) AS rank FROM c)
SELECT event_date, rank, page_path, views FROM r WHERE rank <= 10
