-- Periods of unchanged plan per user.
WITH ev AS (
  SELECT * FROM export_events
  QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY server_upload_time NULLS LAST) = 1
),
p AS (SELECT user_id, event_time, uuid,
             CASE WHEN json_valid(user_properties)
                   AND len(json_keys(user_properties)) = len(list_distinct(json_keys(user_properties)))
                  THEN json_extract_string(user_properties, '$."plan"') END AS plan
      FROM ev WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
c AS (SELECT *, lag(plan) OVER w AS prev_plan, row_number() OVER w AS rn FROM p
      WINDOW w AS (PARTITION BY user_id ORDER BY event_time, uuid)),
s AS (SELECT user_id, event_time, uuid, plan FROM c WHERE rn = 1 OR plan IS DISTINCT FROM prev_plan)
SELECT user_id, event_time AS valid_from,
       lead(event_time) OVER (PARTITION BY user_id ORDER BY event_time, uuid) AS valid_to, plan
FROM s
