WITH scores AS (
    SELECT *, list_position(['bilstm', 'bigru', 'cnn_lstm'], model_name) AS precedence,
           coalesce(mape <= min(mape) OVER (PARTITION BY series_id) + 1e-9, false) AS is_near
    FROM {{stream_forecast_scores}}
    WHERE stage = 'test' AND model_name IN ('bilstm', 'bigru', 'cnn_lstm')
), runs AS (
    SELECT * FROM training_runs
    QUALIFY row_number() OVER (PARTITION BY series_id, model_name ORDER BY finished_at DESC, run_id DESC) = 1
)
SELECT series_id, model_name, n_days, rmse, mae, mape, r2,
       if(isfinite(training_time), training_time, NULL) AS training_time, params,
       (is_near AND row_number() OVER (PARTITION BY series_id ORDER BY is_near DESC, precedence) = 1)::INT AS is_best
FROM scores LEFT JOIN runs USING (series_id, model_name)
