SELECT (item ->> 'sourceCode')::INT AS munid, (item ->> 'targetCode')::INT AS centrality
FROM (SELECT unnest(json_extract(body, '$.correspondenceItems[*]')) AS item FROM lookup_docs
      WHERE doc_name = 'centrality')
