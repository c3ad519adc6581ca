SELECT id, time, max(value) FILTER (component = 'NO2') AS no2, max(value) FILTER (component = 'NO') AS no,
       max(value) FILTER (component = 'NOx') AS nox, max(value) FILTER (component = 'PM10') AS pm10,
       max(value) FILTER (component = 'PM2.5') AS pm2_5, max(value) FILTER (component = 'O3') AS o3,
       max(value) FILTER (component = 'SO2') AS so2, max(value) FILTER (component = 'CO') AS co
FROM {{air_hourly_values}}
WHERE component IN ('NO2', 'NO', 'NOx', 'PM10', 'PM2.5', 'O3', 'SO2', 'CO')
GROUP BY ALL
