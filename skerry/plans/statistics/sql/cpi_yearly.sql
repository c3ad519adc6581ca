SELECT try_cast(record['Tid'] AS INT) AS year, {{finite_value record['08184']}} AS cpi
FROM {{csv_document_records}}
WHERE doc_name = '08184' AND regexp_full_match(record['Tid'], '\d{4}')
