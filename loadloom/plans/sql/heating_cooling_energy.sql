SELECT series_id, year(cal_date)::INT AS year, count(*) AS n_days, base_temp, sum(y) AS actual_mwh,
       sum(base_load) AS base_mwh, sum(heating_slope * greatest(base_temp - t, 0)) AS heating_mwh,
       sum(cooling_slope * greatest(t - base_temp, 0)) AS cooling_mwh
FROM {{temperature_pairs}} JOIN {{balance_point_search}} USING (series_id)
WHERE is_best = 1
GROUP BY ALL
