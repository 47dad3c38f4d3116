SELECT series_id, min(cal_date) AS first_date, max(cal_date) AS last_date, count(*) AS n_days,
       avg(electricity_total) AS mean_total, median(electricity_total) AS median_total
FROM {{known_days}}
GROUP BY ALL
