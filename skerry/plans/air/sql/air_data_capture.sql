SELECT id, year, label AS component, count(*) AS readings, count(*) - count(time) AS untimed,
       count(*) FILTER (NOT good) AS invalid, count(time) - count(DISTINCT time) AS repeats,
       count(DISTINCT time) FILTER (good) AS valid_hours,
       count(DISTINCT time) FILTER (good AND qualitycontrolled) AS checked_hours,
       ((epoch(max(time)) - epoch(min(time))) / 3600 + 1)::BIGINT AS span_hours, valid_hours / span_hours AS capture
FROM (
    SELECT *, coalesce(nullif(component, ''), 'Unknown') AS label,
           coalesce(isfinite(value) AND value >= 0, false) AS good
    FROM air_hours
)
GROUP BY id, year, label
