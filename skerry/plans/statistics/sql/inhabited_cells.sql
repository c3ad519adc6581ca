SELECT tid::INT AS year, region::INT AS munid, rtrim(alder, '+')::INT AS age,
       coalesce({{integer_value value}}, 0) AS people
FROM cube_cells
WHERE table_id = '07459' AND regexp_full_match(region, '\d{4}') AND regexp_full_match(alder, '\d+|105\+')
  AND {{integer_value tid}} BETWEEN 1986 AND 2024
QUALIFY sum(people) OVER (PARTITION BY tid, region) <> 0
