-- Daily, seven-day and thirty-day active users for every date of the data.
WITH ud AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS d FROM export_events
            WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
b AS (SELECT min(CAST(event_time AS DATE)) lo, max(CAST(event_time AS DATE)) hi FROM export_events),
days AS (SELECT CAST(g AS DATE) AS d FROM b, generate_series(lo, hi, INTERVAL 1 DAY) t(g))
SELECT days.d AS activity_date,
  count(DISTINCT ud.user_id) FILTER (WHERE ud.d = days.d) AS dau,
  count(DISTINCT ud.user_id) FILTER (WHERE ud.d > days.d - 7) AS wau,
  count(DISTINCT ud.user_id) AS mau
FROM days LEFT JOIN ud ON ud.d <= days.d AND ud.d > days.d - 30
GROUP BY days.d
