-- Purchases credited to the site that last referred the device before them.
WITH ev AS (
  SELECT *, CASE WHEN json_valid(event_properties)
                  AND len(json_keys(event_properties)) = len(list_distinct(json_keys(event_properties)))
            THEN event_properties END AS doc
  FROM export_events
  QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY server_upload_time NULLS LAST) = 1
),
known AS (
  SELECT *, CASE WHEN event_type = '[Tracker] Page Viewed' THEN json_extract_string(doc, '$."referring_domain"') END AS domain
  FROM ev
),
credited AS (
  SELECT *, CASE WHEN device_id IS NOT NULL THEN last_value(domain IGNORE NULLS) OVER (
             PARTITION BY device_id ORDER BY event_time, event_id, uuid
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END AS referring_domain
  FROM known
)
SELECT referring_domain,
       CASE WHEN json_type(doc, '$."currency"') = 'VARCHAR' THEN json_extract_string(doc, '$."currency"') END AS currency,
       count(*) AS purchases, count(DISTINCT user_id) AS buyers,
       sum(CASE WHEN json_type(doc, '$."price"') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')
           THEN CAST(json_extract_string(doc, '$."price"') AS DOUBLE) END) AS revenue
FROM credited WHERE event_type = 'purchase_completed' GROUP BY ALL
