WITH hourly AS {{generation_hourly}}, months AS (
    SELECT a.bzn, a.prodtype, date_trunc('month', a.hour)::DATE AS month, count(*) AS hours, sum(a.mw) AS energy_mwh,
           max(abs(a.mw - b.mw)) AS max_ramp_mw
    FROM hourly AS a
    LEFT JOIN hourly AS b ON a.bzn = b.bzn AND a.prodtype = b.prodtype AND b.hour = a.hour - INTERVAL 1 HOUR
    GROUP BY ALL
)
SELECT bzn, prodtype, month, hours, energy_mwh,
       energy_mwh / nullif(sum(energy_mwh) OVER (PARTITION BY bzn, month), 0) AS share, max_ramp_mw
FROM months
