-- Stated for resources that do not nest in one another, and for the entity &amp; only.
WITH latest AS (
    SELECT area AS country, timezone('UTC', period_start)::DATE AS day, arg_max(body, payload_id) AS body
    FROM {{market_responses}}
    WHERE document_type = 'A73'
    GROUP BY ALL
), resources AS (
    SELECT country, day, unnest(regexp_extract_all(body, '(?s)<RegisteredResource[ >].*?</RegisteredResource>')) AS xml
    FROM latest
), units AS (
    SELECT country, day, nullif(regexp_extract_all(xml, '<productionType(?:/>|>([^<]*))', 1)[-1], '') AS type,
           nullif(regexp_extract_all(xml, '<name(?:/>|>([^<]*))', 1)[-1], '') AS name
    FROM resources
)
SELECT DISTINCT country, day, coalesce(replace(type, '&amp;', '&'), 'Unknown') AS type,
       coalesce(replace(name, '&amp;', '&'), 'Unknown') AS generation_unit
FROM units
WHERE coalesce(type, name) IS NOT NULL
