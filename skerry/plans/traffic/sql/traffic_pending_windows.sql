SELECT id, window_start, window_end,
       (SELECT count(DISTINCT payload_id) FROM traffic_payloads AS tried
        WHERE tried.id = planned.id AND timezone('UTC', tried.window_start) = planned.window_start) AS attempts
FROM {{traffic_request_windows}} AS planned
ANTI JOIN (SELECT id, window_start FROM {{traffic_responses}} WHERE json_type(edges) = 'ARRAY') USING (id, window_start)
ANTI JOIN (SELECT id AS station, timezone('UTC', time) AS time FROM traffic_hours)
    ON station = planned.id AND time >= window_start AND time < window_end
