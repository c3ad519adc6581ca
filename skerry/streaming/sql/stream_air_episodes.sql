WITH high AS (
    SELECT *, coalesce(time - lag(time) OVER (PARTITION BY id ORDER BY time) > INTERVAL 3 HOUR, true) AS opens
    FROM {{air_hourly_values}}
    WHERE component = 'PM10' AND value > 50
)
SELECT id, min(time) AS first_hour, max(time) AS last_hour, count(*) AS high_hours, max(value) AS peak
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY id ORDER BY time) AS episode FROM high)
GROUP BY id, episode
