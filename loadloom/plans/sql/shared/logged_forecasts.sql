-- The forecast log without copies, with null for NaN.
SELECT DISTINCT * REPLACE (if(isfinite(truth), truth, NULL) AS truth, if(isfinite(pred), pred, NULL) AS pred)
FROM forecast_log
