-- The bronze table after loading the whole feed: every feed row, unchanged.
SELECT * FROM export_events
