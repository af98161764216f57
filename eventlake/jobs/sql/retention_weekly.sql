-- Users of each first-seen week (Monday start) active in each later week.
WITH uw AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_time) AS DATE) AS w FROM export_events
            WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
c AS (SELECT user_id, min(w) AS cohort_week FROM uw GROUP BY user_id),
sz AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT c.cohort_week, CAST((uw.w - c.cohort_week) / 7 AS INTEGER) AS week_offset,
       count(*) AS users, any_value(sz.cohort_size) AS cohort_size
FROM uw JOIN c USING (user_id) JOIN sz USING (cohort_week)
GROUP BY 1, 2
