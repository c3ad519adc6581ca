WITH panel AS {{population_by_age}}
SELECT later.year, coalesce(classes.centrality, 0) AS centrality, later.age, count(*) AS municipalities,
       sum(later.population)::BIGINT AS population, sum(earlier.population)::BIGINT AS previous,
       sum(later.population - earlier.population)::BIGINT AS net_change,
       sum(later.population) / nullif(sum(earlier.population), 0) AS ratio
FROM panel AS later
JOIN panel AS earlier ON earlier.munid = later.munid AND earlier.year = later.year - 1 AND earlier.age = later.age - 1
LEFT JOIN {{centrality_2020}} AS classes ON classes.munid = later.munid
WHERE later.age BETWEEN 1 AND 104
GROUP BY ALL
