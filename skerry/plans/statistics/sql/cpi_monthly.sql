SELECT make_date(record['Tid']::INT, record['Maaned']::INT, 1) AS date, {{finite_value record['08981']}} AS cpi
FROM {{csv_document_records}}
WHERE doc_name = '08981' AND regexp_full_match(record['Tid'], '\d{4}')
  AND regexp_full_match(record['Maaned'], '0[1-9]|1[0-2]')
