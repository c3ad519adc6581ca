SELECT try_cast(entry ->> 'id' AS BIGINT) AS id, entry ->> 'zone' AS zone, entry ->> 'municipality' AS municipality,
       entry ->> 'area' AS area, entry ->> 'station' AS station, entry ->> 'eoi' AS eoi, entry ->> 'type' AS type,
       try_cast(entry ->> 'latitude' AS DOUBLE) AS latitude, try_cast(entry ->> 'longitude' AS DOUBLE) AS longitude,
       entry ->> 'owner' AS owner, entry ->> 'status' AS status, entry ->> 'description' AS description,
       entry ->> 'components' AS components, {{readable_instant (entry ->> 'firstMeasurment')}} AS first_measurement,
       {{readable_instant (entry ->> 'lastMeasurment')}} AS last_measurement
FROM (SELECT unnest(json_extract(body, '$[*]')) AS entry FROM registry_pages WHERE feed = 'air' AND json_valid(body))
