SELECT id, component, timezone('UTC', time) AS time, max(value) AS value
FROM air_hours
WHERE component IS NOT NULL AND time IS NOT NULL AND isfinite(value) AND value >= 0
GROUP BY ALL
