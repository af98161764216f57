-- Page views and viewing users per referring domain.
WITH ev AS (
  SELECT * FROM export_events
  QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY server_upload_time NULLS LAST) = 1
),
v AS (SELECT CASE WHEN json_valid(event_properties)
            AND len(json_keys(event_properties)) = len(list_distinct(json_keys(event_properties)))
       THEN json_extract_string(event_properties, '$."referring_domain"') END AS referring_domain, user_id
      FROM ev WHERE event_type = '[Tracker] Page Viewed')
SELECT referring_domain, count(*) AS views, count(DISTINCT user_id) AS users FROM v GROUP BY ALL
