WITH scores AS (
    SELECT series_id, cal_date, split, truth, column_name, (value - mean) / scale AS score
    FROM (
        SELECT series_id, cal_date, split, electricity_total AS truth,
               COLUMNS(* EXCLUDE (series_id, cal_date, electricity_total, split))::DOUBLE
        FROM {{split_frame}}
    ) UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (series_id, cal_date, split, truth)))) AS cells
    JOIN {{feature_scalers}} USING (series_id, column_name)
), wide AS (
    PIVOT scores ON column_name IN (
        'tavg', 'tmax', 'tmin', 'prcp', 'wspd', 'pres', 'rhum', 'tsun', 'year', 'month', 'day', 'dayofweek',
        'dayofyear', 'quarter', 'weekofyear', 'is_weekend', 'is_holiday', 'is_workday', 'month_sin',
        'month_cos', 'dayofweek_sin', 'dayofweek_cos', 'lag_1', 'lag_2', 'lag_3', 'lag_7', 'lag_14', 'lag_30',
        'rolling_mean_7', 'rolling_std_7', 'rolling_max_7', 'rolling_min_7', 'rolling_mean_30',
        'rolling_std_30', 'rolling_max_30', 'rolling_min_30', 'diff_lag_1', 'diff_lag_7', 'cdd', 'hdd',
        'tavg_sq', 'temp_range', 'season_autumn', 'season_spring', 'season_summer', 'season_winter',
        'target_diff' AS target
    ) USING any_value(score) GROUP BY series_id, cal_date, split, truth
)
SELECT * EXCLUDE (truth), lag(truth, 1, truth) OVER (PARTITION BY series_id, split ORDER BY cal_date) AS prev, truth
FROM wide
