WITH kept AS {{counted_traffic_hours}}, incoming AS (
    SELECT id, time, volume, coverage
    FROM {{traffic_response_hours}}
    WHERE counted AND time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, time ORDER BY payload_id DESC, number DESC) = 1
)
SELECT id, time, volume, coverage, 'stored' AS origin FROM kept ANTI JOIN incoming USING (id, time)
UNION ALL
SELECT *, 'inserted' FROM incoming ANTI JOIN kept USING (id, time)
UNION ALL
SELECT *, 'replaced' FROM incoming SEMI JOIN kept USING (id, time)
