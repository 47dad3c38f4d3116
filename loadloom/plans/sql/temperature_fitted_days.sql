SELECT series_id, cal_date, y AS electricity_total, t AS tavg,
       linear_intercept + linear_slope * t AS linear_fit,
       quad_a + quad_b * t + quad_c * t * t AS quadratic_fit,
       base_load + heating_slope * greatest(base_temp - t, 0)
           + cooling_slope * greatest(t - base_temp, 0) AS degree_day_fit
FROM {{temperature_pairs}}
JOIN {{temperature_polynomials}} USING (series_id)
JOIN {{balance_point_search}} USING (series_id)
WHERE is_best = 1
