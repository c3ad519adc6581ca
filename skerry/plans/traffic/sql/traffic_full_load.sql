SELECT id, count(*) AS planned, count(payload_id) AS answered, coalesce(sum(hours), 0)::BIGINT AS total_rows,
       coalesce(sum(bins), 0)::BIGINT AS length_rows, sum(volume)::BIGINT AS volume, max(time) AS last_time
FROM {{traffic_request_windows}}
LEFT JOIN (SELECT * FROM {{traffic_responses}} WHERE counted) USING (id, window_start, window_end)
LEFT JOIN (
    SELECT payload_id, count(*) AS hours, sum(volume) AS volume, max(time) AS time FROM {{traffic_response_hours}}
    GROUP BY ALL
) USING (payload_id)
LEFT JOIN (SELECT payload_id, count(*) AS bins FROM {{traffic_response_bins}} GROUP BY ALL) USING (payload_id)
GROUP BY id
