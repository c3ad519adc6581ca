SELECT id, min(time) AS first_hour, max(time) AS last_hour, count(*) AS hours, count(*) FILTER (absent) AS absent_hours
FROM (
    SELECT *, time - to_hours(row_number() OVER (PARTITION BY id ORDER BY time)) AS run
    FROM {{traffic_calendar}}
    WHERE volume IS NULL
)
GROUP BY id, run
