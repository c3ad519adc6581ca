SELECT 'aggvol' AS target, payload_id, id, time, NULL::VARCHAR AS length, volume, coverage
FROM {{traffic_response_hours}}
UNION ALL
SELECT 'lengthvol', payload_id, id, time, length, volume, coverage FROM {{traffic_response_bins}}
