SELECT series_id, model_name, stage, cal_date, truth, pred, truth - pred AS residual,
       100 * abs(residual) / abs(nullif(truth, 0)) AS abs_pct_error
FROM {{logged_forecasts}}
