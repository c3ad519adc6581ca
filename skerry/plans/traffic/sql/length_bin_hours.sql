WITH latest AS (
    SELECT id, time, length, last(volume ORDER BY line_no) AS volume,
           length IN ('[5.6,7.6)', '[7.6,12.5)', '[12.5,16.0)', '[16.0,24.0)', '[24.0,..)') AS fine
    FROM {{length_lines_repair}}
    WHERE time IS NOT NULL
    GROUP BY id, time, length
)
SELECT id, time, max(volume) FILTER (length = '[...,5.6)') AS short_volume,
       max(volume) FILTER (length = '[5.6,...)') AS long_volume,
       CASE WHEN count(volume) FILTER (fine) = 5 THEN sum(volume) FILTER (fine)::BIGINT END AS fine_sum
FROM latest
GROUP BY ALL
