WITH moments AS (
    SELECT series_id, count(*) AS n_days, regr_intercept(y, t) AS linear_intercept, regr_slope(y, t) AS linear_slope,
           regr_r2(y, t) AS linear_r2, avg(t) AS mean_t, avg(t * t) AS mean_s, avg(y) AS mean_y,
           var_pop(t) AS tt, var_pop(t * t) AS ss, var_pop(y) AS yy,
           covar_pop(t, t * t) AS ts, covar_pop(t, y) AS ty, covar_pop(t * t, y) AS sy,
           (ty * ss - sy * ts) / (tt * ss - ts * ts) AS b, (sy * tt - ty * ts) / (tt * ss - ts * ts) AS c
    FROM {{temperature_pairs}}
    GROUP BY series_id
)
SELECT series_id, n_days, linear_intercept, linear_slope, linear_r2, mean_y - b * mean_t - c * mean_s AS quad_a,
       b AS quad_b, c AS quad_c, (b * ty + c * sy) / yy AS quad_r2, -b / (2 * nullif(c, 0)) AS vertex
FROM moments
