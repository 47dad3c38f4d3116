SELECT series_id, model_name, cal_date, truth, pred, correction, pred + correction AS corrected_pred
FROM {{logged_forecasts}}
LEFT JOIN (
    SELECT series_id, model_name, avg(truth - pred) AS correction
    FROM {{logged_forecasts}}
    WHERE stage = 'val'
    GROUP BY ALL
) USING (series_id, model_name)
WHERE stage = 'test'
