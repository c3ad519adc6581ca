WITH RECURSIVE panel AS {{population_by_age}}, latest AS (
    SELECT munid, age, coalesce(population, 0)::DOUBLE AS people
    FROM (SELECT munid, unnest(range(106))::INT AS age FROM (SELECT DISTINCT munid FROM panel WHERE year = 2024))
    LEFT JOIN (SELECT * FROM panel WHERE year = 2024) USING (munid, age)
), ratios AS (
    SELECT munid, age, coalesce(people / nullif(base, 0), 1) AS ratio
    FROM latest
    LEFT JOIN (
        SELECT munid, least(age + 1, 105) AS age, sum(population) AS base FROM panel WHERE year = 2023 AND age <= 105
        GROUP BY ALL
    ) USING (munid, age)
), projected (year, munid, age, population) AS (
    SELECT 2024, * FROM latest
    UNION ALL
    SELECT year + 1, munid, age, any_value(ratio) * sum(population)
    FROM (SELECT year, munid, population, unnest(if(age = 0, [0, 1], [least(age + 1, 105)])) AS age FROM projected)
    JOIN ratios USING (munid, age)
    WHERE year < 2034
    GROUP BY year, munid, age
)
SELECT * FROM projected WHERE year > 2024
