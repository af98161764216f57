-- Both sides of the event-type lookup: unlisted raw types and unused list names.
WITH used AS (SELECT event_type, count(*) AS events FROM export_events GROUP BY event_type),
names AS (SELECT DISTINCT name FROM event_types)
SELECT 'unlisted' AS side, event_type AS name, events FROM used
WHERE event_type IS NULL OR event_type NOT IN (SELECT name FROM names)
UNION ALL
SELECT 'unused', name, 0 FROM names
WHERE name NOT IN (SELECT event_type FROM used WHERE event_type IS NOT NULL)
