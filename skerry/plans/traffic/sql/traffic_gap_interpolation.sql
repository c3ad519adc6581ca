WITH bracketed AS (
    SELECT *, last_value(knot IGNORE NULLS) OVER (PARTITION BY id ORDER BY time) AS a,
           last_value(knot IGNORE NULLS) OVER (PARTITION BY id ORDER BY time DESC) AS b
    FROM (SELECT *, CASE WHEN volume IS NOT NULL THEN [epoch(time) / 3600, volume] END AS knot
          FROM {{traffic_calendar}})
)
SELECT id, time, coalesce(knot[2], a[2] + (b[2] - a[2]) * (epoch(time) / 3600 - a[1]) / (b[1] - a[1]), a[2]) AS volume,
       CASE WHEN knot IS NOT NULL THEN 'measured' WHEN a IS NULL THEN 'missing' WHEN b IS NULL THEN 'carried'
            ELSE 'interpolated' END AS source
FROM bracketed
