WITH test AS (SELECT * FROM {{logged_forecasts}} WHERE stage = 'test')
SELECT series_id, cal_date, a.truth, a.pred AS bilstm_pred, b.pred AS bigru_pred, c.pred AS cnn_lstm_pred
FROM test AS a JOIN test AS b USING (series_id, cal_date) JOIN test AS c USING (series_id, cal_date)
WHERE a.model_name = 'bilstm' AND b.model_name = 'bigru' AND c.model_name = 'cnn_lstm'
