WITH answers AS (
    SELECT bzn, document_type, process_type, coalesce(nullif(psrtype, ''), 'Unknown') AS psrtype, timestamp,
           payload_id, max(quantity) AS quantity
    FROM {{market_points}}
    WHERE document_type <> 'A73'
    GROUP BY ALL
), changes AS (
    SELECT *, quantity IS DISTINCT FROM lag(quantity) OVER (
        PARTITION BY bzn, document_type, process_type, psrtype, timestamp ORDER BY payload_id) AS opens
    FROM answers
), numbered AS (
    SELECT *, sum(opens::INT) OVER (
        PARTITION BY bzn, document_type, process_type, psrtype, timestamp ORDER BY payload_id)::INT AS version
    FROM changes JOIN (SELECT DISTINCT payload_id, fetched_at FROM power_payloads) USING (payload_id)
), versions AS (
    SELECT bzn, document_type, process_type, psrtype, timestamp, version, quantity, min(payload_id) AS payload_id,
           timezone('UTC', arg_min(fetched_at, payload_id)) AS valid_from, count(*) AS responses
    FROM numbered
    GROUP BY ALL
)
SELECT * EXCLUDE (responses),
       lead(valid_from) OVER (PARTITION BY bzn, document_type, process_type, psrtype, timestamp ORDER BY version)
           AS valid_to,
       responses
FROM versions
