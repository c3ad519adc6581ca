SELECT bzn, date_trunc('month', timestamp)::DATE AS month, count(*) AS points,
       count(*) FILTER (timestamp <> legacy_timestamp) AS shifted,
       max(abs(date_sub('minute', timestamp, legacy_timestamp))) AS max_shift_minutes,
       max(legacy_timestamp) AS legacy_last
FROM {{market_points}}
WHERE counted AND document_type = 'A75' AND process_type = 'A16'
GROUP BY ALL
