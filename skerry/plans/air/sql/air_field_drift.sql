WITH objects AS (
    SELECT id, year, reading, count(*) OVER (PARTITION BY year) AS in_year
    FROM {{air_response_readings}}
    WHERE counted AND json_type(reading) = 'OBJECT'
)
SELECT year, field, count(*) AS readings, count(reading ->> field) AS non_null, count(DISTINCT id) AS stations,
       count(*) / max(in_year) AS share, field IN ('fromTime', 'toTime', 'value', 'qualitycontrolled') AS declared
FROM (SELECT *, unnest(json_keys(reading)) AS field FROM objects)
GROUP BY year, field
