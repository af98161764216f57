-- The published log reads back as the history, row for row.
SELECT log_time, log_item, log_description FROM extract_log
