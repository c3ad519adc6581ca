WITH records AS (
    SELECT 'aggvol' AS target, id, timezone('UTC', time) AS time, volume, coverage FROM traffic_hours
    UNION ALL BY NAME SELECT 'aggvol' AS target, * FROM {{traffic_hourly_totals}}
    UNION ALL BY NAME SELECT 'lengthvol' AS target, * FROM {{length_lines_repair}}
    UNION ALL BY NAME SELECT 'lengthvol' AS target, * FROM {{traffic_hourly_by_length}}
), clocks AS (
    SELECT *, timezone('Europe/Oslo', timezone('UTC', time)) AS clock FROM records
)
SELECT target, id, strftime(clock, '%Y-%m-%dT%H:%M:%S') || '+0' || date_diff('hour', time, clock) || ':00' AS time,
       nullif(length, '') AS length, volume, coverage
FROM clocks
