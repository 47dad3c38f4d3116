SELECT station_id, cal_date, count(*) AS n_readings, coalesce(sum(load_mw), 0) AS electricity_total, tavg,
       CASE WHEN tavg IS NOT NULL THEN greatest(18 - tavg, 0) END AS hdd,
       CASE WHEN tavg IS NOT NULL THEN greatest(tavg - 18, 0) END AS cdd
FROM {{study_readings}} JOIN load_series USING (series_id) LEFT JOIN {{weather_ingest}} USING (station_id, cal_date)
WHERE station_id IS NOT NULL
GROUP BY station_id, cal_date, tavg
