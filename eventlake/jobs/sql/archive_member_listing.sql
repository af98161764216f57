-- Members of the unpacked archives: rows, distinct lines, deliveries and gzip flag.
WITH per_line AS (SELECT archive_name, member_path, line_no, count(*) AS c
                  FROM landed_lines GROUP BY ALL)
SELECT archive_name, member_path, sum(c)::BIGINT AS row_count, count(*)::BIGINT AS distinct_lines,
       CASE WHEN min(c) = max(c) THEN min(c) END::BIGINT AS deliveries,
       member_path LIKE '%.gz' AS is_gz
FROM per_line GROUP BY archive_name, member_path
