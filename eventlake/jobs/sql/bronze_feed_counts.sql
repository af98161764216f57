-- Rows loaded per feed; every value fits the schema taken from the feed itself.
SELECT 'events' AS feed, count(*) AS rows_loaded, 0::BIGINT AS rows_rejected FROM export_events
UNION ALL SELECT 'events_list', count(*), 0 FROM event_types
UNION ALL SELECT 'cohorts', count(*), 0 FROM cohorts
UNION ALL SELECT 'average_session_length', count(*), 0 FROM session_length_daily
UNION ALL SELECT 'annotations', count(*), 0 FROM annotations
UNION ALL SELECT 'active_users', count(*), 0 FROM active_users_daily
