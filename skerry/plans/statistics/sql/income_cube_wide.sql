SELECT segment, region, husholdtype, tid,
       max({{integer_value value}}) FILTER (contentscode = 'AntallHushold') AS nhouseholds,
       max({{integer_value value}}) FILTER (contentscode = 'InntSkatt') AS income_posttax,
       count(*) FILTER (value = ':') > 0 AS suppressed
FROM cube_cells
WHERE table_id = '06944' AND contentscode IN ('AntallHushold', 'InntSkatt')
GROUP BY ALL
