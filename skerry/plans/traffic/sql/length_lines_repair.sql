SELECT line_no, try_cast(field.id AS BIGINT) AS id, {{readable_instant field.stamp}} AS time,
       nullif(field.length, 'None') AS length, try_cast(field.volume AS BIGINT) AS volume,
       try_cast(field.coverage AS DOUBLE) AS coverage
FROM (
    SELECT line_no, regexp_extract(line, '^(\d{1,18}),([^,]*),(None|\[[\d.]+,[\d.]+\)),(\d{0,18}),(|\d+(?:\.\d+)?)$',
                                   ['id', 'stamp', 'length', 'volume', 'coverage']) AS field
    FROM length_lines
)
WHERE field.id <> '' AND (field.stamp = '' OR time IS NOT NULL)
