SELECT year, muni_sum, "national", abs(muni_sum - "national") AS difference
FROM (SELECT year, sum(population)::BIGINT AS muni_sum FROM {{population_by_age}} GROUP BY year)
LEFT JOIN (
    SELECT try_cast(tid AS INT) AS year, sum({{integer_value value}})::BIGINT AS "national"
    FROM cube_cells
    WHERE table_id = '07459' AND region = '0' AND alder = ''
    GROUP BY ALL
) USING (year)
