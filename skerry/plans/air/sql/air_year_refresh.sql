WITH fresh AS {{air_payload_readings}}, store AS (
    SELECT id, year, value, qualitycontrolled, true AS is_new FROM fresh
    UNION ALL
    SELECT id, year, value, qualitycontrolled, false FROM air_hours ANTI JOIN fresh USING (id, year)
)
SELECT id, year, CASE WHEN NOT is_new THEN 'kept' WHEN size IS NULL THEN 'added' ELSE 'replaced' END AS action,
       coalesce(size, 0) AS rows_before, count(*) AS rows_after, count(*) FILTER (qualitycontrolled) AS checked_after,
       max(value) FILTER (isfinite(value)) AS max_value_after
FROM store LEFT JOIN (SELECT id, year, count(*) AS size FROM air_hours GROUP BY ALL) USING (id, year)
GROUP BY ALL
