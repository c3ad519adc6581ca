SELECT *
FROM (
    SELECT id, year(day)::INT AS year, count(*) AS days, avg(volume) AS mean_daily,
           avg(volume) FILTER (isodow(day) <= 5) AS mean_weekday, avg(volume) FILTER (isodow(day) > 5) AS mean_weekend
    FROM {{traffic_daily_volumes}}
    WHERE complete
    GROUP BY ALL
)
LEFT JOIN (
    SELECT id, year(clock)::INT AS year, list(volume ORDER BY volume DESC, time)[30] AS design_volume,
           list(time ORDER BY volume DESC, time)[30] AS design_time
    FROM {{counted_traffic_hours}}
    WHERE is_full
    GROUP BY ALL
) USING (id, year)
