SELECT bzn, date_trunc('hour', datetime) AS hour, avg(day_ahead) FILTER (day_ahead > 0) AS forecast_mw,
       avg(actual) FILTER (actual > 0) AS load_mw
FROM {{total_load}}
GROUP BY ALL
HAVING load_mw IS NOT NULL
