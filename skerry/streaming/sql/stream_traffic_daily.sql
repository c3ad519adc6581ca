SELECT id, time::DATE AS day, count(*) AS hours, count(volume) AS measured_hours, sum(volume)::BIGINT AS volume,
       max(volume) AS peak_volume
FROM {{counted_traffic_hours}}
GROUP BY ALL
