SELECT *, full_hours * 3600 = epoch(timezone('Europe/Oslo', (day + 1)::TIMESTAMP))
                              - epoch(timezone('Europe/Oslo', day::TIMESTAMP)) AS complete
FROM (
    SELECT id, clock::DATE AS day, count(*) AS hours, count(*) FILTER (is_full) AS full_hours,
           sum(volume)::BIGINT AS volume
    FROM {{counted_traffic_hours}}
    GROUP BY ALL
)
