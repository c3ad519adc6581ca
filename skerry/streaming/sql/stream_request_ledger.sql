SELECT id, timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end,
       count(*) AS attempts,
       count(*) - count(size) AS failures, max(payload_id) FILTER (size IS NOT NULL) AS best_payload_id,
       CASE WHEN count(size) = 0 THEN 'retry' WHEN arg_max(size, payload_id) > 0 THEN 'done' ELSE 'empty' END AS state,
       timezone('UTC', min(fetched_at)) AS first_fetched, timezone('UTC', max(fetched_at)) AS last_fetched
FROM (SELECT DISTINCT * EXCLUDE (body) FROM traffic_payloads)
LEFT JOIN (
    SELECT payload_id, json_array_length(edges) AS size FROM {{traffic_responses}} WHERE json_type(edges) = 'ARRAY'
) USING (payload_id)
GROUP BY ALL
