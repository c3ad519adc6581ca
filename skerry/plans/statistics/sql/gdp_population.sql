WITH records AS {{csv_document_records}}, national_cells AS (
    SELECT doc_name AS table_id, '' AS segment, '0' AS region, record['ContentsCode'] AS contentscode,
           record['Tid'] AS tid, record[doc_name] AS value
    FROM records
    WHERE record['Region'] = '0'
), product AS (
    SELECT replace(record['Tid'], 'K', 'Q') AS time,
           max({{finite_value record['09190']}}) FILTER (record['Makrost'] = 'bnpb.nr23_9') AS gdp,
           max({{finite_value record['09190']}}) FILTER (record['Makrost'] = 'bnpb.nr23_9fn') AS gdp_mainland
    FROM records
    WHERE doc_name = '09190' AND record['ContentsCode'] = 'FastePriserSesJust'
      AND record['Makrost'] IN ('bnpb.nr23_9', 'bnpb.nr23_9fn')
    GROUP BY ALL
)
SELECT product.*, population
FROM product JOIN {{spliced_population national_cells}} ON time = year(quarter) || 'Q' || quarter(quarter)
