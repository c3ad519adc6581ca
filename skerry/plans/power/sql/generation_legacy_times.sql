SELECT bzn, short_name AS prodtype, legacy_timestamp AS timestamp, quantity
FROM {{market_points}} LEFT JOIN {{market_codes}} ON doc_name = 'production_types' AND code = psrtype
WHERE counted AND document_type = 'A75' AND process_type = 'A16'
