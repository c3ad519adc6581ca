WITH placed AS (
    SELECT id, network, kind, radians(lat) AS north, radians(lon) AS east
    FROM stations
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), pairs AS (
    SELECT a.id, t.id AS counter, 2 * 6371 * asin(sqrt(least(1,
               pow(sin((t.north - a.north) / 2), 2)
               + cos(a.north) * cos(t.north) * pow(sin((t.east - a.east) / 2), 2)))) AS km
    FROM placed AS a JOIN placed AS t ON t.north BETWEEN a.north - 0.001 AND a.north + 0.001
    WHERE a.network = 'air' AND t.network = 'traffic' AND t.kind = 'VEHICLE' AND km <= 5
)
SELECT id AS air_id, first(counter ORDER BY km, counter) AS traffic_id, min(km) AS distance_km,
       count(km) AS counters_nearby
FROM stations LEFT JOIN pairs USING (id)
WHERE network = 'air'
GROUP BY id
