-- Vendor-reported active users against users counted from events.
WITH rep AS (SELECT DISTINCT report_date, app_id, interval_days, users FROM active_users_daily
             WHERE segment = 'All Users'),
ud AS (SELECT DISTINCT app_id, user_id, CAST(event_time AS DATE) AS d FROM export_events
       WHERE user_id IS NOT NULL AND event_time IS NOT NULL)
SELECT rep.report_date, rep.app_id, rep.interval_days, rep.users AS reported_users,
       count(DISTINCT ud.user_id) AS computed_users,
       count(DISTINCT ud.user_id) - rep.users AS difference
FROM rep LEFT JOIN ud ON ud.app_id = rep.app_id AND ud.d <= rep.report_date
                     AND ud.d > rep.report_date - rep.interval_days
GROUP BY rep.report_date, rep.app_id, rep.interval_days, rep.users
