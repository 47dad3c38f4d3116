SELECT series_id, cal_date, electricity_total,
       CASE WHEN count(electricity_total) OVER recent = 30 THEN avg(electricity_total) OVER recent END AS moving_mean_30
FROM {{known_days}}
WINDOW recent AS (PARTITION BY series_id ORDER BY cal_date ROWS 29 PRECEDING)
