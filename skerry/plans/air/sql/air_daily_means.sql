SELECT id, component, time::DATE AS day, count(*) AS hours, avg(value) AS mean_value, min(value) AS min_value,
       max(value) AS max_value, first(time ORDER BY value DESC, time) AS peak_time, count(*) >= 18 AS valid
FROM {{air_hourly_values}}
GROUP BY ALL
