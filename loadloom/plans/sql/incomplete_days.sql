WITH days AS (
    SELECT series_id, meter_id, ts::DATE AS cal_date, count(*) AS n_rows, count(DISTINCT hour(ts)) AS n_hours,
           count(*) FILTER (isfinite(load_mw) IS NOT TRUE) AS n_missing
    FROM hourly_load
    WHERE year(ts) BETWEEN 2004 AND 2018
    GROUP BY ALL
), spans AS (
    SELECT series_id, meter_id, unnest(generate_series(min(cal_date), max(cal_date), INTERVAL 1 DAY))::DATE AS cal_date
    FROM days
    GROUP BY series_id, meter_id
)
SELECT series_id, meter_id, cal_date, coalesce(COLUMNS('^n_'), 0)
FROM spans LEFT JOIN days USING (series_id, meter_id, cal_date)
WHERE (n_rows = 24 AND n_hours = 24 AND n_missing = 0) IS NOT TRUE
