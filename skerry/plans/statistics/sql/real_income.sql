WITH nominal AS (
    SELECT year, coalesce(munid2020, pairs.munid) AS munid, sum(households)::BIGINT AS nhouseholds,
           sum(households * posttax) / sum(households) AS income
    FROM {{income_pairs}} AS pairs LEFT JOIN {{code_crosswalk}} USING (munid)
    WHERE households > 0 AND posttax IS NOT NULL
    GROUP BY ALL
), deflated AS (
    SELECT nominal.*, income * 100 / nullif(cpi, 0) AS real_income FROM nominal LEFT JOIN {{cpi_yearly}} USING (year)
)
SELECT later.*, later.real_income / nullif(earlier.real_income, 0) AS growth_factor
FROM deflated AS later LEFT JOIN deflated AS earlier ON earlier.munid = later.munid AND earlier.year = later.year - 1
