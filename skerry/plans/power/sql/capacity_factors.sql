WITH capacities AS (SELECT bzn, prodtype, timestamp AS hour, max(quantity) AS capacity FROM {{installed_capacity}}
                    GROUP BY ALL)
SELECT bzn, prodtype, date_trunc('month', hour)::DATE AS month, count(*) AS hours,
       count(*) FILTER (capacity > 0) AS rated_hours,
       sum(mw) FILTER (capacity > 0) / sum(capacity) FILTER (capacity > 0) AS capacity_factor
FROM {{generation_hourly}} ASOF LEFT JOIN capacities USING (bzn, prodtype, hour)
GROUP BY ALL
