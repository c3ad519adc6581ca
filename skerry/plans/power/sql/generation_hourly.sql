SELECT bzn, prodtype, date_trunc('hour', timestamp) AS hour, count(*) AS instants, avg(quantity) AS mw
FROM (SELECT bzn, prodtype, timestamp, max(quantity) AS quantity FROM {{generation_by_type}} GROUP BY ALL)
WHERE prodtype IS NOT NULL
GROUP BY ALL
