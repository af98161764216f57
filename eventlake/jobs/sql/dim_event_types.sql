-- Event-type dimension: the list renamed, repeats kept.
SELECT id AS events_list_id, name AS event_name FROM event_types
