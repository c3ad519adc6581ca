-- The usable responses; counted marks the latest one to its request.
SELECT payload_id, id, timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end,
       payload_id = max(payload_id) OVER (PARTITION BY id, window_start, window_end) AS counted,
       json_extract(body, '$.data.trafficData.volume.byHour.edges') AS edges
FROM (SELECT DISTINCT * FROM traffic_payloads WHERE http_status = 200 AND json_valid(body))
