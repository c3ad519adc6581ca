SELECT bzn, coalesce(nullif(psrtype, ''), 'Unknown') AS psrtype, timestamp,
       first(quantity ORDER BY payload_id DESC, quantity DESC) AS quantity, max(payload_id) AS payload_id
FROM {{market_points}}
WHERE document_type = 'A75' AND process_type = 'A16'
GROUP BY ALL
