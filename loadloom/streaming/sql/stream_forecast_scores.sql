SELECT series_id, model_name, stage, max(cal_date) AS last_date, count(*) AS n_days,
       sqrt(avg(pow(truth - pred, 2))) AS rmse, avg(abs(truth - pred)) AS mae,
       CASE WHEN min(abs(truth)) > 0 THEN avg(100 * abs(truth - pred) / abs(nullif(truth, 0))) END AS mape,
       CASE WHEN count(DISTINCT truth) > 1 THEN 1 - sum(pow(truth - pred, 2)) / regr_sxx(pred, truth) END AS r2
FROM {{logged_forecasts}}
WHERE truth IS NOT NULL AND pred IS NOT NULL
GROUP BY ALL
