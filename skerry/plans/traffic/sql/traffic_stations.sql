SELECT row_number() OVER (ORDER BY page_id, number) - 1 AS id, point ->> 'id' AS point_id, point ->> 'name' AS name,
       try_cast(point ->> '$.location.municipality.number' AS INT) AS municipality,
       point ->> '$.location.roadReference.shortForm' AS road_ref,
       try_cast(point ->> '$.location.coordinates.latLon.lat' AS DOUBLE) AS lat,
       try_cast(point ->> '$.location.coordinates.latLon.lon' AS DOUBLE) AS lon,
       {{readable_instant (point ->> '$.dataTimeSpan.firstData')}} AS firsttime,
       {{readable_instant (point ->> '$.dataTimeSpan.latestData.volumeByHour')}} AS lasthour,
       {{readable_instant (point ->> '$.dataTimeSpan.latestData.volumeByDay')}} AS lastday,
       (point ->> 'trafficRegistrationType') IS NOT DISTINCT FROM 'BICYCLE' AS bike,
       (point ->> 'registrationFrequency') IS NOT DISTINCT FROM 'PERIODIC' AS periodic,
       (point ->> 'operationalStatus') IS NOT DISTINCT FROM 'RETIRED' AS retired,
       (point ->> 'operationalStatus') IS NOT DISTINCT FROM 'TEMPORARILY_OUT_OF_SERVICE' AS tempout
FROM (
    SELECT page_id, unnest(list) AS point, generate_subscripts(list, 1) AS number
    FROM (
        SELECT page_id, json_extract(body, '$.data.trafficRegistrationPoints[*]') AS list
        FROM registry_pages
        WHERE feed = 'traffic' AND json_valid(body)
    )
)
