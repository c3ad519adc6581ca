WITH plan AS (
    SELECT bzn, document_type, process_type, year FROM {{power_request_plan}}
), answers AS (
    SELECT payload_id, area AS bzn, document_type, process_type, year(timezone('UTC', period_start)) AS year
    FROM {{market_responses}}
), planned AS (
    SELECT * FROM plan LEFT JOIN answers USING (bzn, document_type, process_type, year)
), written AS (
    SELECT bzn, document_type, process_type, count(*) AS row_count, min(timestamp) AS first_time,
           max(timestamp) AS last_time, avg(quantity) AS mean_quantity
    FROM (
        SELECT * FROM {{market_points}}
        WHERE counted AND payload_id IN (SELECT payload_id FROM planned)
        QUALIFY document_type <> 'A65' OR row_number() OVER (
            PARTITION BY bzn, document_type, process_type, timestamp ORDER BY payload_id DESC, quantity DESC) = 1
    )
    GROUP BY ALL
), years AS (
    SELECT bzn, document_type, process_type, count(DISTINCT year) AS planned_years,
           count(DISTINCT year) FILTER (payload_id IS NOT NULL) AS answered_years
    FROM planned
    GROUP BY ALL
)
SELECT * REPLACE (coalesce(row_count, 0) AS row_count)
FROM years LEFT JOIN written USING (bzn, document_type, process_type)
