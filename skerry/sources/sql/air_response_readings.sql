WITH blocks AS (
    SELECT * EXCLUDE (body), unnest(json_extract(body, '$[*]')) AS block FROM {{air_responses}}
), readings AS (
    SELECT * EXCLUDE (block), block ->> 'component' AS component,
           list_count(json_extract_string(block, '$.values[*].fromTime')) > 0 AS has_start,
           unnest(json_extract(block, '$.values[*]')) AS reading
    FROM blocks
)
SELECT payload_id, counted, id, year, component, reading,
       {{readable_instant if(has_start, reading ->> 'fromTime', reading ->> 'toTime')}} AS time,
       try_cast(reading ->> 'value' AS DOUBLE) AS value,
       try_cast(reading ->> 'qualitycontrolled' AS BOOLEAN) AS qualitycontrolled
FROM readings
