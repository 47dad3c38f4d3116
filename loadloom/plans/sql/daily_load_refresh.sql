SELECT series_id, cal_date,
       coalesce(sum(load_mw), 0) AS electricity_total, avg(load_mw) AS electricity_mean,
       max(load_mw) AS electricity_max, min(load_mw) AS electricity_min, count(*) AS n_readings,
       CASE WHEN min(received_at) >= TIMESTAMP '2018-07-15' THEN 'inserted'
            WHEN max(received_at) < TIMESTAMP '2018-07-15' THEN 'unchanged'
            ELSE 'updated' END AS change_type
FROM {{study_readings}}
GROUP BY series_id, cal_date
