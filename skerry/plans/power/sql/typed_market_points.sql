SELECT bzn, short_name AS prodtype, timestamp, quantity
FROM {{market_points}} LEFT JOIN {{market_codes}} ON doc_name = 'production_types' AND code = psrtype
WHERE counted AND [document_type, process_type] = $argument
