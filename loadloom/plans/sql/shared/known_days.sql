-- The daily history with null for NaN.
SELECT series_id, cal_date,
       if(isfinite(COLUMNS(* EXCLUDE (series_id, cal_date))), COLUMNS(* EXCLUDE (series_id, cal_date)), NULL)
FROM daily_history
