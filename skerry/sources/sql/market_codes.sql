SELECT doc_name, entry ->> 'code' AS code, entry ->> 'short_name' AS short_name
FROM (SELECT doc_name, unnest(json_extract(body, '$[*]')) AS entry FROM lookup_docs WHERE doc_name LIKE '%types')
