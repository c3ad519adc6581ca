SELECT id, timezone('UTC', time) AS time, timezone('Europe/Oslo', traffic_hours.time) AS clock, volume, coverage,
       volume IS NOT NULL AND coverage IS NOT DISTINCT FROM 1 AS is_full
FROM traffic_hours
WHERE time IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY id, traffic_hours.time)
