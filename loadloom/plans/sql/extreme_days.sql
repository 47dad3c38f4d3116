SELECT series_id,
       first(cal_date ORDER BY y DESC, cal_date) FILTER (y IS NOT NULL) AS max_date, max(y) AS max_total,
       first(cal_date ORDER BY y, cal_date) FILTER (y IS NOT NULL) AS min_date, min(y) AS min_total
FROM (SELECT series_id, cal_date, electricity_total AS y FROM {{known_days}})
GROUP BY ALL
