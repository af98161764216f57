-- Lines of gzip members, one per (archive, member, line), blank lines dropped.
SELECT archive_name, member_path, line_no, any_value(value) AS value
FROM landed_lines
WHERE member_path LIKE '%.gz'
GROUP BY archive_name, member_path, line_no
HAVING NOT regexp_full_match(any_value(value), '[\s\p{Z}\x{0B}\x{85}]*')
