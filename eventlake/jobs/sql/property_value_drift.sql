-- Kinds of value of each property key by day, and the days on which the usual kind changes.
WITH docs AS (
  SELECT CAST(event_time AS DATE) AS event_date, CAST(event_properties AS JSON) AS doc FROM export_events
  WHERE json_valid(event_properties) AND json_type(event_properties) = 'OBJECT'
    AND len(json_keys(event_properties)) = len(list_distinct(json_keys(event_properties)))
),
entries AS (
  SELECT event_date, unnest(json_keys(doc)) AS prop_key, unnest(json_extract(doc, '$.*')) AS value FROM docs
),
kinds AS (
  SELECT event_date, prop_key,
         CASE json_type(value) WHEN 'UBIGINT' THEN 'integer' WHEN 'BIGINT' THEN 'integer' WHEN 'VARCHAR' THEN 'string'
              WHEN 'DOUBLE' THEN CASE WHEN CAST(value AS DOUBLE) = floor(CAST(value AS DOUBLE)) THEN 'integer' ELSE 'fraction' END
              ELSE lower(json_type(value)) END AS value_kind,
         count(*) AS row_count
  FROM entries GROUP BY ALL
),
days AS (
  SELECT event_date, prop_key, sum(row_count) AS total,
         first(value_kind ORDER BY row_count DESC, value_kind) FILTER (WHERE value_kind <> 'null') AS main_kind
  FROM kinds GROUP BY ALL
),
changes AS (
  SELECT *, coalesce(main_kind <> last_value(main_kind IGNORE NULLS) OVER (
           PARTITION BY prop_key ORDER BY event_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS type_changed
  FROM days
)
SELECT event_date, prop_key, value_kind, row_count, CAST(row_count / total AS DOUBLE) AS share, main_kind, type_changed
FROM kinds JOIN changes USING (event_date, prop_key)
