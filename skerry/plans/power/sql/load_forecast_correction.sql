WITH instants AS {{total_load}}, models AS (
    SELECT bzn, count(*) AS training_rows, count(DISTINCT day_ahead) AS levels,
           regr_slope(actual, day_ahead) AS slope, regr_intercept(actual, day_ahead) AS intercept
    FROM instants
    WHERE datetime < TIMESTAMP '2024-01-01' AND day_ahead > 0 AND actual > 0
    GROUP BY bzn
)
SELECT bzn, datetime, day_ahead, actual, coalesce(training_rows, 0) AS training_rows,
       CASE WHEN levels >= 2 THEN intercept + slope * day_ahead ELSE day_ahead END AS corrected
FROM instants LEFT JOIN models USING (bzn)
WHERE datetime >= TIMESTAMP '2024-01-01' AND day_ahead > 0
