SELECT series_id, column_name, count(*) AS n_train, avg(value) AS mean,
       if(stddev_pop(value) < 1e-9, 1, stddev_pop(value)) AS scale
FROM (
    SELECT series_id, COLUMNS(* EXCLUDE (series_id, cal_date, electricity_total, split))::DOUBLE
    FROM {{split_frame}}
    WHERE split = 'train'
) UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (series_id))))
GROUP BY ALL
