SELECT series_id, cal_date,
       coalesce(sum(load_mw), 0) AS electricity_total, avg(load_mw) AS electricity_mean,
       max(load_mw) AS electricity_max, min(load_mw) AS electricity_min
FROM {{study_readings}}
GROUP BY ALL
