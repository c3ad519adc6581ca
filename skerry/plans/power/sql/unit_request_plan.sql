WITH grid AS (
    SELECT country, unnest((
        SELECT generate_series(date_trunc('month', min(day)), last_day(max(day)), INTERVAL 1 DAY) FROM unit_frames
    ))::DATE AS day
    FROM (SELECT DISTINCT country FROM unit_frames)
)
SELECT country, day, strftime(day, '%Y%m%d0000') AS period_start, strftime(day + 1, '%Y%m%d0000') AS period_end,
       coalesce(frames, 0) AS attempts,
       CASE WHEN frames IS NULL THEN 'missing' WHEN accepted THEN 'accepted' ELSE 'rejected' END AS state
FROM grid
LEFT JOIN (SELECT country, day, count(DISTINCT frame_id) AS frames FROM unit_frames GROUP BY ALL) USING (country, day)
LEFT JOIN (SELECT DISTINCT country, day, true AS accepted FROM {{accepted_frame_cells}}) USING (country, day)
