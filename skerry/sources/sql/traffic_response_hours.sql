SELECT payload_id, counted, id, number, {{readable_instant (edge ->> '$.node.from')}} AS time,
       try_cast(edge ->> '$.node.total.volumeNumbers.volume' AS BIGINT) AS volume,
       try_cast(edge ->> '$.node.total.coverage.percentage' AS DOUBLE) / 100 AS coverage,
       json_extract(edge, '$.node.byLengthRange[*]') AS bins
FROM (
    SELECT payload_id, counted, id, unnest(list) AS edge, generate_subscripts(list, 1) AS number
    FROM (SELECT *, json_extract(edges, '$[*]') AS list FROM {{traffic_responses}})
)
