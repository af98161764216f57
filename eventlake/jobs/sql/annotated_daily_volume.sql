-- Daily events with the sorted distinct annotation labels of that day.
WITH ev AS (
  SELECT * FROM export_events
  QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY server_upload_time NULLS LAST) = 1
),
c AS (SELECT CAST(event_time AS DATE) AS d, count(*) AS n FROM ev WHERE event_time IS NOT NULL GROUP BY 1),
days AS (SELECT CAST(g AS DATE) AS d FROM (SELECT min(d) lo, max(d) hi FROM c), generate_series(lo, hi, INTERVAL 1 DAY) t(g)),
lab AS (SELECT annotation_date AS d, list_sort(list(DISTINCT label)) AS labels FROM annotations GROUP BY 1)
SELECT days.d AS event_date, coalesce(c.n, 0) AS events, coalesce(lab.labels, []) AS labels
FROM days LEFT JOIN c USING (d) LEFT JOIN lab USING (d)
