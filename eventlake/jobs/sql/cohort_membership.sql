-- Users who did the event of a cohort's latest definition within its window.
WITH latest AS (
  SELECT * FROM cohorts QUALIFY row_number() OVER (PARTITION BY cohort_id ORDER BY last_computed DESC) = 1
),
docs AS (
  SELECT *, CASE WHEN json_valid(definition) AND json_type(definition) = 'OBJECT'
                  AND len(json_keys(definition)) = len(list_distinct(json_keys(definition))) THEN definition END AS doc
  FROM latest
),
rules AS (
  SELECT cohort_id, app_id, last_computed, json_extract_string(doc, '$.event') AS event,
         CAST(json_extract_string(doc, '$.window_days') AS DOUBLE) AS days
  FROM docs
  WHERE json_type(doc, '$.type') = 'VARCHAR' AND json_extract_string(doc, '$.type') = 'event'
    AND json_type(doc, '$.event') = 'VARCHAR' AND json_type(doc, '$.window_days') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
)
SELECT r.cohort_id, e.user_id, count(DISTINCT e.uuid) AS matching_events, max(e.event_time) AS last_match
FROM rules r JOIN export_events e ON e.app_id = r.app_id AND e.event_type = r.event
WHERE r.days > 0 AND r.days = floor(r.days) AND e.user_id IS NOT NULL AND e.event_time <= r.last_computed
  AND epoch_us(r.last_computed) - epoch_us(e.event_time) < r.days * 86400000000
GROUP BY ALL
