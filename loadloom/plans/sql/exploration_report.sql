SELECT * FROM {{series_summary}}
JOIN {{extreme_days}} USING (series_id)
LEFT JOIN (SELECT series_id, weekend_gap_pct, holiday_drop_pct FROM {{day_type_effects}}) USING (series_id)
LEFT JOIN (
    SELECT series_id,
           CASE WHEN count(DISTINCT tavg) > 1 AND count(DISTINCT y) FILTER (tavg IS NOT NULL) > 1
                THEN corr(y, tavg) END AS temp_corr,
           avg(y) FILTER (season = 'spring') AS spring_mean, avg(y) FILTER (season = 'summer') AS summer_mean,
           avg(y) FILTER (season = 'autumn') AS autumn_mean, avg(y) FILTER (season = 'winter') AS winter_mean
    FROM {{known_totals}}
    GROUP BY series_id
) USING (series_id)
