WITH types AS (
    SELECT entry ->> 'description' AS type, min(entry ->> 'short_name') AS name
    FROM (SELECT unnest(json_extract(body, '$[*]')) AS entry FROM lookup_docs WHERE doc_name = 'production_types')
    GROUP BY ALL
), units AS (
    SELECT country, coalesce(name, 'Unknown') AS prodtype, datetime AS hour, sum(mw) AS unit_mw
    FROM (
        SELECT country, type, generation_unit, datetime, max(generation_mw) AS mw
        FROM {{unit_generation_long}}
        WHERE datetime IS NOT NULL AND generation_mw IS NOT NULL AND generation_unit NOT LIKE '%Actual Consumption'
        GROUP BY ALL
    ) LEFT JOIN types USING (type)
    GROUP BY ALL
), zones AS (
    SELECT rtrim(bzn, '0123456789') AS country, prodtype, hour, sum(mw) AS zone_mw
    FROM {{generation_hourly}}
    GROUP BY ALL
), months AS (
    SELECT country, prodtype, date_trunc('month', hour)::DATE AS month, count(unit_mw + zone_mw) AS matched_hours,
           count(*) - count(zone_mw) AS unit_only_hours, count(*) - count(unit_mw) AS zone_only_hours,
           sum(unit_mw) FILTER (zone_mw IS NOT NULL) AS unit_mwh, sum(zone_mw) FILTER (unit_mw IS NOT NULL) AS zone_mwh
    FROM units FULL JOIN zones USING (country, prodtype, hour)
    GROUP BY ALL
)
SELECT *, CASE WHEN zone_mwh > 0 THEN unit_mwh / zone_mwh END AS unit_share FROM months
