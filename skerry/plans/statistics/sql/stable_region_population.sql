WITH RECURSIVE links AS (
    SELECT unnest([munid_from, munid_to]) AS one, unnest([munid_to, munid_from]) AS other FROM {{change_log_typed}}
), reached (munid, code) AS (
    SELECT one, one FROM links
    UNION
    SELECT munid, other FROM reached JOIN links ON one = code
), regions AS (
    SELECT munid, min(code) AS smallest, count(*) AS size FROM reached GROUP BY munid
)
SELECT year, coalesce(smallest, munid) AS region_id, coalesce(size, 1) AS codes, sum(people)::BIGINT AS population
FROM {{inhabited_cells}} LEFT JOIN regions USING (munid)
GROUP BY ALL
