-- Every record of every CSV document, as a map from header name to field. Records are single lines here.
WITH lines AS (
    SELECT doc_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS number
    FROM (SELECT doc_name, regexp_extract_all(body, '[^\r\n]+') AS lines FROM lookup_docs WHERE NOT json_valid(body))
), split AS (
    SELECT doc_name, number, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END) AS fields
    FROM lines
)
SELECT doc_name, map(header.fields, list_resize(record.fields, len(header.fields))) AS record
FROM split AS record JOIN split AS header USING (doc_name)
WHERE header.number = 1 AND record.number > 1
