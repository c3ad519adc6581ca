SELECT id, component, min(time) AS first_hour, max(time) AS last_hour, count(*) AS hours, value
FROM (
    SELECT *, time - to_hours(row_number() OVER (PARTITION BY id, component, value ORDER BY time)) AS run
    FROM {{air_hourly_values}}
)
GROUP BY id, component, value, run
HAVING count(*) >= 6
