-- The usable responses without tag prefixes. SQL has no XML parser, so a closed root stands for well-formed.
SELECT DISTINCT payload_id, area, document_type, process_type, period_start, period_end,
       regexp_replace(body, '(</?)\w+:', '\1', 'g') AS body
FROM power_payloads
WHERE http_status = 200 AND regexp_matches(body, '</(\w+:)?\w+_MarketDocument>\s*$')
