SELECT bzn, timestamp AS datetime,
       first(quantity ORDER BY payload_id DESC, quantity DESC) FILTER (process_type = 'A01') AS day_ahead,
       first(quantity ORDER BY payload_id DESC, quantity DESC) FILTER (process_type = 'A16') AS actual
FROM {{market_points}}
WHERE document_type = 'A65' AND process_type IN ('A01', 'A16') AND $argument
GROUP BY ALL
