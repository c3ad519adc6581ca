SELECT year, coalesce(munid_forward, pairs.munid) AS munid, coalesce(sum(households), 0)::DOUBLE AS nhouseholds,
       coalesce(sum(households * posttax), 0) / nullif(sum(households), 0) AS income
FROM {{income_pairs}} AS pairs LEFT JOIN {{code_crosswalk}} USING (munid)
GROUP BY ALL
