SELECT series_id, cal_date, electricity_total, electricity_total - past[1] AS target_diff,
       past[1] AS lag_1, past[2] AS lag_2, past[3] AS lag_3, past[7] AS lag_7, past[14] AS lag_14, past[30] AS lag_30,
       if(list_count(past[1:7]) = 7, list_avg(past[1:7]), NULL) AS rolling_mean_7,
       if(list_count(past[1:7]) = 7, list_stddev_samp(past[1:7]), NULL) AS rolling_std_7,
       if(list_count(past[1:7]) = 7, list_max(past[1:7]), NULL) AS rolling_max_7,
       if(list_count(past[1:7]) = 7, list_min(past[1:7]), NULL) AS rolling_min_7,
       if(list_count(past[1:30]) = 30, list_avg(past[1:30]), NULL) AS rolling_mean_30,
       if(list_count(past[1:30]) = 30, list_stddev_samp(past[1:30]), NULL) AS rolling_std_30,
       if(list_count(past[1:30]) = 30, list_max(past[1:30]), NULL) AS rolling_max_30,
       if(list_count(past[1:30]) = 30, list_min(past[1:30]), NULL) AS rolling_min_30,
       past[1] - past[2] AS diff_lag_1, past[7] - past[8] AS diff_lag_7
FROM (
    SELECT *, list(electricity_total) OVER earlier AS past
    FROM {{known_days}}
    WINDOW earlier AS (PARTITION BY series_id ORDER BY cal_date DESC ROWS BETWEEN 1 FOLLOWING AND 30 FOLLOWING)
)
