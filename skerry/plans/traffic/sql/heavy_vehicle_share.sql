SELECT id, date_trunc('month', {{local_time time}})::DATE AS month, count(*) AS hours,
       sum(short_volume)::BIGINT AS short_volume, sum(long_volume)::BIGINT AS long_volume,
       sum(long_volume) / nullif(sum(short_volume + long_volume), 0) AS long_share
FROM {{length_bin_hours}}
WHERE short_volume IS NOT NULL AND long_volume IS NOT NULL
GROUP BY ALL
