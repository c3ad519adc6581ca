SELECT bzn, date_trunc('month', hour)::DATE AS month, count(*) AS hours, avg(miss) AS bias, avg(abs(miss)) AS mae,
       sqrt(avg(miss * miss)) AS rmse, avg(abs(miss) / load_mw) AS mape
FROM (SELECT *, forecast_mw - load_mw AS miss FROM {{hourly_load}})
WHERE miss IS NOT NULL
GROUP BY ALL
