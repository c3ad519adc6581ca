-- Every hour of every station's span, with its counted row if it has one.
WITH counted AS {{counted_traffic_hours}}
SELECT id, time, volume, clock IS NULL AS absent
FROM (SELECT id, unnest(generate_series(min(time), max(time), INTERVAL 1 HOUR)) AS time FROM counted GROUP BY id)
LEFT JOIN counted USING (id, time)
