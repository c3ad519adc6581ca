WITH output AS (
    SELECT country, type, generation_unit, datetime, max(generation_mw) AS mw
    FROM {{unit_generation_long}}
    WHERE datetime IS NOT NULL AND generation_mw IS NOT NULL AND generation_unit <> 'Unknown'
    GROUP BY ALL
), standing AS (
    SELECT *, datetime - to_hours(row_number() OVER (PARTITION BY country, type,
           generation_unit ORDER BY datetime)) AS run
    FROM output
    WHERE mw <= 0
), runs AS (
    SELECT country, type, generation_unit, min(datetime) AS first_hour, max(datetime) AS last_hour, count(*) AS hours
    FROM standing
    GROUP BY country, type, generation_unit, run
)
SELECT runs.*, coalesce(mw > 0, false) AS restarted
FROM runs
LEFT JOIN (SELECT *, datetime - INTERVAL 1 HOUR AS last_hour FROM output)
    USING (country, type, generation_unit, last_hour)
