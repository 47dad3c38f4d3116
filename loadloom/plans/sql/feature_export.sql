WITH lists AS (
    SELECT series_id,
           'tavg,tmax,tmin,prcp,wspd,pres,rhum,tsun,year,month,day,dayofweek,dayofyear,quarter,weekofyear,'
           || 'is_weekend,is_holiday,is_workday,month_sin,month_cos,dayofweek_sin,dayofweek_cos,'
           || 'lag_1,lag_2,lag_3,lag_7,lag_14,lag_30,rolling_mean_7,rolling_std_7,rolling_max_7,rolling_min_7,'
           || 'rolling_mean_30,rolling_std_30,rolling_max_30,rolling_min_30,cdd,hdd,tavg_sq,temp_range,'
           || array_to_string(list_sort(list(DISTINCT 'season_' || season)), ',') AS feature_names
    FROM daily_history JOIN {{calendar_build}} USING (cal_date)
    GROUP BY series_id
)
SELECT series_id, split, count(*) AS n_rows, min(cal_date) AS first_date, max(cal_date) AS last_date,
       len(string_split(feature_names, ',')) AS n_features, feature_names
FROM {{split_frame}} JOIN lists USING (series_id)
GROUP BY ALL
