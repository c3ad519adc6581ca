WITH periods AS (
    SELECT table_id, tid, count(*) AS cells, count(*) - count(value) AS missing,
           count(*) FILTER (value = '.') AS not_applicable, count(*) FILTER (value = ':') AS suppressed,
           count(*) FILTER (value NOT IN ('.', ':') AND {{integer_value value}} IS NULL) AS invalid,
           (SELECT max(try_cast(doc_name[10:] AS DATE)) FROM lookup_docs
            WHERE starts_with(doc_name, 'codes_at_')
              AND try_cast(doc_name[10:] AS DATE) <= try_cast(tid[:4] || '-01-01' AS DATE)) AS date
    FROM cube_cells
    GROUP BY table_id, tid
), municipalities AS (
    SELECT table_id, tid, region::INT AS code, coalesce(sum({{integer_value value}}), 0) AS total
    FROM cube_cells
    WHERE regexp_full_match(region, '\d{4}')
    GROUP BY ALL
)
SELECT table_id, tid, cells, missing, not_applicable, suppressed, invalid,
       count(*) FILTER (total = 0) AS empty_municipalities,
       CASE WHEN count(date) > 0 THEN count(*) FILTER (total <> 0 AND listed IS NULL) END AS unlisted_municipalities
FROM periods
LEFT JOIN municipalities USING (table_id, tid)
LEFT JOIN (SELECT DISTINCT date, code, true AS listed FROM {{listed_codes}}) USING (date, code)
GROUP BY ALL
