WITH codes AS {{market_codes}}, zones AS (
    SELECT bzn, min(code) AS area_code FROM {{area_codes}} WHERE bzn IS NOT NULL GROUP BY bzn
), wanted AS (
    SELECT *, unnest([['ActGenType', 'Real'], ['GenType', 'YA'], ['GenForecast', 'YA'], ['SysLoad', 'DA'],
                      ['SysLoad', 'Real']]) AS product
    FROM (SELECT *, unnest(range(2014, 2025))::INT AS year FROM zones)
)
SELECT bzn, area_code, d.code AS document_type, p.code AS process_type, year,
       year || '01010000' AS period_start, (year + 1) || '01010000' AS period_end,
       (SELECT count(DISTINCT payload_id) FROM power_payloads AS landed
        WHERE http_status = 200 AND area = bzn AND landed.document_type = d.code AND landed.process_type = p.code
          AND year(timezone('UTC', landed.period_start)) = wanted.year) AS responses
FROM wanted
JOIN codes AS d ON d.doc_name = 'document_types' AND d.short_name = product[1]
JOIN codes AS p ON p.doc_name = 'process_types' AND p.short_name = product[2]
