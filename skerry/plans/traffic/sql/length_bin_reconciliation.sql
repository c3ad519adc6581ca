SELECT id, time, volume AS total, short_volume + long_volume AS coarse_sum, long_volume, fine_sum
FROM {{length_bin_hours}} LEFT JOIN {{counted_traffic_hours}} USING (id, time)
WHERE (coarse_sum IS NOT NULL AND coarse_sum IS DISTINCT FROM total) OR fine_sum <> long_volume
