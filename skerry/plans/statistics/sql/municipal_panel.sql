SELECT year, munid, population, centrality, nhouseholds, income
FROM (SELECT year, munid, sum(population)::BIGINT AS population FROM {{population_by_age}} GROUP BY ALL)
LEFT JOIN {{centrality_2020}} USING (munid)
LEFT JOIN {{household_income}} USING (year, munid)
