WITH folds AS (
    SELECT series_id, model_name, fold,
           CASE WHEN min(abs(truth)) > 0 THEN avg(100 * abs(truth - pred) / abs(nullif(truth, 0))) END AS mape,
           CASE WHEN count(DISTINCT truth) > 1 THEN 1 - sum(pow(truth - pred, 2)) / regr_sxx(pred, truth) END AS r2
    FROM {{logged_forecasts}}
    WHERE stage = 'cv' AND fold IS NOT NULL AND truth IS NOT NULL AND pred IS NOT NULL
    GROUP BY ALL
), listed AS (
    SELECT series_id, unnest(['linear', 'bilstm', 'bigru', 'cnn_lstm']) AS model_name,
           unnest([1, 2, 3, 4]) AS model_order
    FROM (SELECT DISTINCT series_id FROM folds)
)
SELECT series_id, model_name, model_order, count(fold) AS n_folds,
       avg(mape) AS mape_mean, stddev_samp(mape) AS mape_std, avg(r2) AS r2_mean, stddev_samp(r2) AS r2_std
FROM listed LEFT JOIN folds USING (series_id, model_name)
GROUP BY ALL
