WITH periods AS (
    SELECT id, component, time, value, if(component = 'NO2', 200, 350) AS allowed
    FROM {{air_hourly_values}}
    WHERE component IN ('NO2', 'SO2')
    UNION ALL
    SELECT id, component, day::TIMESTAMP, round(mean_value, 6), if(component = 'PM10', 50, 25)
    FROM {{air_daily_means}}
    WHERE component IN ('PM10', 'PM2.5') AND valid
)
SELECT id, component, year(time)::INT AS year, count(*) AS periods, count(*) FILTER (value > allowed) AS exceedances,
       min(time) FILTER (value > allowed) AS first_exceedance, max(value) AS worst
FROM periods
GROUP BY ALL
