-- The aligned forecasts in long form, where truth and prediction are known.
SELECT * FROM (
    SELECT series_id, truth,
           unnest(['bilstm', 'bigru', 'cnn_lstm']) AS model_name,
           unnest([bilstm_pred, bigru_pred, cnn_lstm_pred]) AS pred
    FROM {{aligned_forecasts}}
)
WHERE truth IS NOT NULL AND pred IS NOT NULL
