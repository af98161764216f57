-- Per date: users first seen that day and users seen before.
WITH ud AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS d FROM export_events
            WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
f AS (SELECT user_id, min(d) AS first_d FROM ud GROUP BY user_id),
b AS (SELECT min(CAST(event_time AS DATE)) lo, max(CAST(event_time AS DATE)) hi FROM export_events),
days AS (SELECT CAST(g AS DATE) AS d FROM b, generate_series(lo, hi, INTERVAL 1 DAY) t(g)),
x AS (SELECT ud.d, count(*) FILTER (WHERE ud.d = f.first_d) AS n, count(*) FILTER (WHERE ud.d > f.first_d) AS r
      FROM ud JOIN f USING (user_id) GROUP BY ud.d)
SELECT days.d AS activity_date, coalesce(x.n, 0) AS new_users, coalesce(x.r, 0) AS returning_users
FROM days LEFT JOIN x USING (d)
