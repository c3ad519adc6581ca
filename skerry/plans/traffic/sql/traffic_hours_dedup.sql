SELECT id, timezone('UTC', time) AS time, last(volume ORDER BY line_no) AS volume,
       last(coverage ORDER BY line_no) AS coverage,
       count(*) AS copies, count(DISTINCT (volume, coverage)) > 1 AS conflicting
FROM traffic_hours
WHERE time IS NOT NULL
GROUP BY ALL
