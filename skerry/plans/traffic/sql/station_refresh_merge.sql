WITH saved AS (SELECT * FROM stations WHERE network = 'traffic'), listed AS (
    SELECT * FROM {{traffic_stations}} WHERE point_id IS NOT NULL QUALIFY id = max(id) OVER (PARTITION BY point_id)
)
SELECT saved.id, point_id, listed.name, listed.lat, listed.lon, listed.id AS listed_id,
       CASE WHEN saved.name IS DISTINCT FROM listed.name OR saved.lat IS DISTINCT FROM listed.lat
                 OR saved.lon IS DISTINCT FROM listed.lon THEN 'changed' ELSE 'same' END AS status
FROM saved JOIN listed USING (point_id)
UNION ALL
SELECT id, point_id, name, lat, lon, NULL, 'unlisted' FROM saved ANTI JOIN listed USING (point_id)
UNION ALL
SELECT (SELECT max(id) FROM stations) + row_number() OVER (ORDER BY id), point_id, name, lat, lon, id, 'new'
FROM listed ANTI JOIN saved USING (point_id)
