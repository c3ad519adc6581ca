SELECT year, coalesce(munid2020, cells.munid) AS munid, age, sum(people)::BIGINT AS population
FROM {{inhabited_cells}} AS cells LEFT JOIN {{code_crosswalk}} USING (munid)
GROUP BY ALL
