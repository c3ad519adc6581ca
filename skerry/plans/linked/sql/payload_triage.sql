-- SQL has no XML parser, so a closed root stands for well-formed.
WITH checked AS (
    SELECT 'traffic' AS feed, payload_id, http_status, false AS declined,
           CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{')
                THEN len(json_extract(body, '$.data.trafficData.volume.byHour.edges[*]')) END AS found
    FROM traffic_payloads
    UNION
    SELECT 'air', payload_id, http_status, false,
           CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\[')
               THEN len(json_extract(body, '$[*].values[*]')) END
    FROM air_payloads
    UNION
    SELECT 'power', payload_id, http_status, http_status IN (200, 400)
    AND contains(body, 'Acknowledgement_MarketDocument'),
           CASE WHEN regexp_matches(body, '</(\w+:)?\w+_MarketDocument>\s*$') THEN len(regexp_extract_all(
               body, '<(\w+:)?' || if(document_type = 'A73', 'RegisteredResource', 'Point') || '[\s/>]')) END
    FROM power_payloads
)
SELECT feed, payload_id,
       CASE WHEN declined THEN 'no_data' WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN found IS NULL THEN 'malformed' WHEN found = 0 THEN 'empty' ELSE 'ok' END AS status,
       if(status = 'ok', found, 0) AS records
FROM checked
