WITH places AS (SELECT * FROM {{station_municipalities}} WHERE munid IS NOT NULL), roads AS (
    SELECT year(time)::INT AS year, munid, count(DISTINCT id) AS counters, avg(volume) AS mean_volume
    FROM {{counted_traffic_hours}} JOIN places USING (id)
    WHERE is_full AND kind = 'VEHICLE'
    GROUP BY ALL
), air AS (
    SELECT year(time)::INT AS year, munid, count(DISTINCT id) AS monitors, avg(value) AS mean_no2
    FROM {{air_hourly_values}} JOIN places USING (id)
    WHERE component = 'NO2'
    GROUP BY ALL
)
SELECT year, munid, coalesce(counters, 0) AS counters, mean_volume, coalesce(monitors, 0) AS monitors, mean_no2,
       population, centrality
FROM roads
FULL JOIN air USING (year, munid)
LEFT JOIN (SELECT year, munid, sum(population)::BIGINT AS population FROM {{population_by_age}} GROUP BY ALL)
    USING (year, munid)
LEFT JOIN {{centrality_2020}} USING (munid)
