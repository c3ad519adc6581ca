-- The good points of all usable responses; counted marks the latest response to its request.
WITH responses AS (
    SELECT *, payload_id = max(payload_id) OVER (
        PARTITION BY area, document_type, process_type, period_start, period_end) AS counted
    FROM {{market_responses}}
), series AS (
    SELECT * EXCLUDE (body), unnest(regexp_extract_all(body, '(?s)<TimeSeries[ >].*?</TimeSeries>')) AS xml
    FROM responses
), periods AS (
    SELECT * EXCLUDE (xml), regexp_extract(xml, '<psrType>([^<]*)', 1) AS psrtype,
           list_any_value(list_transform(regexp_extract_all(xml, '<start>([^<]*)', 1),
                                         lambda stamp: {{readable_instant stamp}})) AS first_start,
           unnest(regexp_extract_all(xml, '(?s)<Period[ >].*?</Period>')) AS xml
    FROM series
), points AS (
    SELECT * EXCLUDE (xml), {{readable_instant regexp_extract(xml, '<start>([^<]*)', 1)}} AS start,
           coalesce(try_cast(regexp_extract(xml, '<resolution>PT(\d+)M<', 1) AS INT),
                    try_cast(regexp_extract(xml, '<resolution>PT(\d+)H<', 1) AS INT) * 60, 60) AS step,
           unnest(regexp_extract_all(xml, '(?s)<Point[ >].*?</Point>')) AS xml
    FROM periods
), typed AS (
    SELECT *, {{integer_value regexp_extract(xml, '<position>([^<]*)', 1)}} AS number,
           {{finite_value regexp_extract(xml, '<quantity>([^<]*)', 1)}} AS quantity
    FROM points
)
SELECT payload_id, counted, area AS bzn, document_type, process_type, psrtype, quantity,
       start + to_minutes((number - 1) * step) AS timestamp, first_start + to_hours(number - 1) AS legacy_timestamp
FROM typed
WHERE number > 0 AND quantity IS NOT NULL AND start IS NOT NULL
