SELECT *, mean_volume / nullif(sum(mean_volume) OVER (PARTITION BY id), 0) AS share
FROM (
    SELECT id, isodow(clock)::INT AS weekday, hour(clock)::INT AS hour, count(*) AS samples, avg(volume) AS mean_volume,
           median(volume) AS median_volume
    FROM {{counted_traffic_hours}}
    WHERE is_full
    GROUP BY ALL
)
