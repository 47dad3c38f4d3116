SELECT * FROM (
    SELECT series_id, cal_date, days.electricity_total, target_diff, tavg, tmax, tmin, prcp, wspd, pres, rhum, tsun,
           calendar.* EXCLUDE (cal_date, season),
           history.* EXCLUDE (series_id, cal_date, electricity_total, target_diff),
           greatest(tavg - 18, 0) AS cdd, greatest(18 - tavg, 0) AS hdd,
           tavg * tavg AS tavg_sq, tmax - tmin AS temp_range,
           (season = 'autumn')::INT AS season_autumn, (season = 'spring')::INT AS season_spring,
           (season = 'summer')::INT AS season_summer, (season = 'winter')::INT AS season_winter
    FROM {{known_days}} AS days
    JOIN {{history_features}} AS history USING (series_id, cal_date)
    JOIN {{calendar_build}} AS calendar USING (cal_date)
    WHERE electricity_mean IS NOT NULL AND electricity_max IS NOT NULL AND electricity_min IS NOT NULL
)
WHERE COLUMNS(*) IS NOT NULL
