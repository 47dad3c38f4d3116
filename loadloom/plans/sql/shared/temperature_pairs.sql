-- Temperature t and load y of the series that can be fitted.
SELECT series_id, cal_date, tavg AS t, electricity_total AS y
FROM {{known_days}}
WHERE tavg IS NOT NULL AND electricity_total IS NOT NULL
WINDOW series AS (PARTITION BY series_id)
QUALIFY count(DISTINCT tavg) OVER series >= 3 AND count(DISTINCT electricity_total) OVER series > 1
