SELECT id, last_hour::DATE AS day, count(*) AS windows, max(mean) AS max_mean
FROM (
    SELECT id, last_hour, avg(value) AS mean
    FROM (SELECT id, value, time + to_hours(unnest(range(8))) AS last_hour FROM {{air_hourly_values}}
          WHERE component = 'O3')
    GROUP BY ALL
    HAVING count(*) >= 6
)
GROUP BY ALL
