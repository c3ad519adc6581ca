SELECT air_id, component, lag_hours, traffic_id, count(*) AS pairs,
       CASE WHEN min(value) < max(value) AND min(volume) < max(volume) THEN corr(value, volume) END AS correlation,
       avg(value) AS mean_value, avg(volume) AS mean_volume
FROM (SELECT *, unnest(range(4))::INT AS lag_hours FROM {{air_hourly_values}}) AS air
JOIN {{air_nearest_counter}} ON air_id = air.id
JOIN {{counted_traffic_hours}} AS road ON road.id = traffic_id AND road.time = air.time - to_hours(lag_hours)
WHERE is_full
GROUP BY ALL
HAVING count(*) >= 24
