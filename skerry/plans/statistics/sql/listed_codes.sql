SELECT {{integer_value record['code']}}::INT AS code, record['name'] AS name, try_cast(doc_name[10:] AS DATE) AS date
FROM {{csv_document_records}}
WHERE starts_with(doc_name, 'codes_at_')
