SELECT id, kind, coalesce(munid2020, munid) AS munid
FROM (SELECT id, kind, CASE WHEN regexp_full_match(municipality, '\d{4}') THEN municipality::INT END AS munid
      FROM stations)
LEFT JOIN {{code_crosswalk}} USING (munid)
