WITH hours AS {{traffic_response_hours}}
SELECT payload_id, counted, number, entry, id, time, bin ->> '$.lengthRange.representation' AS length,
       try_cast(bin ->> '$.total.volumeNumbers.volume' AS BIGINT) AS volume,
       try_cast(bin ->> '$.total.coverage.percentage' AS DOUBLE) / 100 AS coverage
FROM (SELECT * EXCLUDE (bins), unnest(bins) AS bin, generate_subscripts(bins, 1) AS entry FROM hours)
UNION ALL
SELECT payload_id, counted, number, 0, id, time,
       unnest(['[...,5.6)', '[5.6,...)', '[5.6,7.6)', '[7.6,12.5)', '[12.5,16.0)', '[16.0,24.0)', '[24.0,..)']), NULL,
       NULL
FROM hours
WHERE coalesce(len(bins), 0) = 0
