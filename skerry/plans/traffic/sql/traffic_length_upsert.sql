WITH kept AS (
    SELECT id, time, length, volume, coverage
    FROM {{length_lines_repair}}
    WHERE time IS NOT NULL AND length IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, time, length ORDER BY line_no DESC) = 1
), incoming AS (
    SELECT id, time, length, volume, coverage
    FROM {{traffic_response_bins}}
    WHERE counted AND time IS NOT NULL AND length IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, time, length ORDER BY payload_id DESC, number DESC, entry DESC) = 1
)
SELECT *, 'stored' AS origin FROM kept ANTI JOIN incoming USING (id, time, length)
UNION ALL
SELECT *, 'inserted' FROM incoming ANTI JOIN kept USING (id, time, length)
UNION ALL
SELECT *, 'replaced' FROM incoming SEMI JOIN kept USING (id, time, length)
