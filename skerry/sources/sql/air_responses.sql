-- The usable responses; counted marks the latest one for its station-year.
SELECT payload_id, id, year, body, payload_id = max(payload_id) OVER (PARTITION BY id, year) AS counted
FROM (SELECT DISTINCT * FROM air_payloads WHERE http_status = 200 AND json_valid(body)
      AND regexp_matches(body, '^\s*\['))
