WITH cells AS {{accepted_frame_cells}}, rosters AS {{unit_rosters}}, framed AS (
    SELECT DISTINCT country, day, type, generation_unit FROM cells
), grid AS (
    SELECT country, unnest((
        SELECT generate_series(date_trunc('month', min(day)), last_day(max(day)), INTERVAL 1 DAY) FROM unit_frames
    ))::DATE AS day
    FROM (SELECT DISTINCT country FROM unit_frames)
), gaps AS (
    SELECT *,
        (SELECT max(f.day) FROM framed AS f
         WHERE f.country = grid.country AND f.day BETWEEN date_trunc('month', grid.day) AND grid.day) AS frame_day,
        (SELECT min(r.day) FROM rosters AS r
         WHERE r.country = grid.country AND r.day BETWEEN date_trunc('month', grid.day) AND grid.day) AS roster_day
    FROM grid ANTI JOIN framed USING (country, day)
)
SELECT * EXCLUDE (day) FROM cells
UNION ALL
SELECT gaps.day + to_hours(unnest(range(24))), gaps.country, coalesce(f.type, r.type),
       coalesce(f.generation_unit, r.generation_unit), NULL
FROM gaps
LEFT JOIN framed AS f ON f.country = gaps.country AND f.day = frame_day
LEFT JOIN rosters AS r ON r.country = gaps.country AND r.day = roster_day AND frame_day IS NULL
