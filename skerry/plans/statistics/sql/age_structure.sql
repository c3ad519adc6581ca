WITH ages AS (
    SELECT year, munid, age, population AS people, sum(population) OVER (PARTITION BY year, munid) AS everyone,
           sum(population) OVER (PARTITION BY year, munid ORDER BY age) AS so_far
    FROM {{population_by_age}}
)
SELECT year, munid, sum(people)::BIGINT AS population, sum(if(age <= 19, people, 0))::BIGINT AS young,
       sum(if(age BETWEEN 20 AND 66, people, 0))::BIGINT AS working, sum(if(age >= 67, people, 0))::BIGINT AS old,
       min(age) FILTER (everyone > 0 AND so_far >= everyone / 2) AS median_age,
       CASE WHEN sum(people) > 0 THEN sum(age * people) / sum(people) END AS mean_age,
       (young + old) / nullif(working, 0) AS dependency_ratio
FROM ages
GROUP BY year, munid
