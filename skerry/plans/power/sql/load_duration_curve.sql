SELECT bzn, year, share AS "percent", len(loads) AS hours,
       loads[greatest((share * len(loads) + 99) // 100, 1)] AS load_mw
FROM (
    SELECT *, unnest(range(101))::INT AS share
    FROM (SELECT bzn, year(hour)::INT AS year, list(load_mw ORDER BY load_mw DESC) AS loads FROM {{hourly_load}}
          GROUP BY ALL)
)
