SELECT month, level, region, count(DISTINCT id) AS stations, count(*) AS hours, sum(volume)::BIGINT AS volume
FROM (
    SELECT id, volume, date_trunc('month', clock)::DATE AS month, unnest(['municipality', 'county', 'nation']) AS level,
           unnest([coalesce(munid, -1), coalesce(munid // 100, -1), 0]) AS region
    FROM {{counted_traffic_hours}} JOIN {{station_municipalities}} USING (id)
    WHERE kind = 'VEHICLE' AND volume IS NOT NULL
)
GROUP BY ALL
