SELECT bzn, hour, coalesce(types, 0) AS types, generation_mw, load_mw, generation_mw / load_mw AS self_supply
FROM (SELECT bzn, hour, count(*) AS types, sum(mw) AS generation_mw FROM {{generation_hourly}} GROUP BY ALL)
FULL JOIN {{hourly_load}} USING (bzn, hour)
