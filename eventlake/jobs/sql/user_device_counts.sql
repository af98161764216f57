-- Distinct devices, platforms and vendor person numbers per user, over all rows.
SELECT user_id, count(DISTINCT device_id) AS devices, count(DISTINCT platform) AS platforms,
       count(DISTINCT profile_id) AS profiles
FROM export_events WHERE user_id IS NOT NULL GROUP BY user_id
