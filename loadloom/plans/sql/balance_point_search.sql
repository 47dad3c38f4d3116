WITH degrees AS (
    SELECT *, greatest(base_temp - t, 0) AS h, greatest(t - base_temp, 0) AS c
    FROM (SELECT *, unnest(range(10, 50)) / 2 AS base_temp FROM {{temperature_pairs}})
), fits AS (
    SELECT series_id, base_temp, var_pop(h) * var_pop(c) - pow(covar_pop(h, c), 2) AS determinant,
           CASE WHEN max(h) = 0 THEN 0 WHEN max(c) = 0 THEN regr_slope(y, h)
                ELSE (covar_pop(h, y) * var_pop(c) - covar_pop(c, y) * covar_pop(h, c)) / determinant
           END AS heating_slope,
           CASE WHEN max(c) = 0 THEN 0 WHEN max(h) = 0 THEN regr_slope(y, c)
                ELSE (covar_pop(c, y) * var_pop(h) - covar_pop(h, y) * covar_pop(h, c)) / determinant
           END AS cooling_slope,
           avg(y) - heating_slope * avg(h) - cooling_slope * avg(c) AS base_load
    FROM degrees
    GROUP BY series_id, base_temp
), scored AS (
    SELECT series_id, base_temp, base_load, heating_slope, cooling_slope,
           cooling_slope / nullif(heating_slope, 0) AS slope_ratio,
           1 - avg(pow(y - base_load - heating_slope * h - cooling_slope * c, 2)) / var_pop(y) AS r2
    FROM degrees JOIN fits USING (series_id, base_temp)
    GROUP BY ALL
)
SELECT * EXCLUDE (is_near),
       (row_number() OVER (PARTITION BY series_id ORDER BY is_near DESC, base_temp) = 1)::INT AS is_best
FROM (SELECT *, r2 >= max(r2) OVER (PARTITION BY series_id) - 1e-9 AS is_near FROM scored)
