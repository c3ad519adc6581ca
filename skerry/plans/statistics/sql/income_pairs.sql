SELECT tid::INT AS year, segment, region::INT AS munid,
       sum(value::BIGINT) FILTER (contentscode = 'AntallHushold') AS households,
       sum(value::BIGINT) FILTER (contentscode = 'InntSkatt') AS posttax
FROM cube_cells
WHERE table_id = '06944' AND regexp_full_match(region, '\d{4}') AND try_cast(husholdtype AS DOUBLE) = 0
  AND contentscode IN ('AntallHushold', 'InntSkatt')
  AND {{integer_value tid}} IS NOT NULL AND {{integer_value value}} IS NOT NULL
GROUP BY ALL
