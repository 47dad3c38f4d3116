WITH observed AS (
    SELECT series_id, truth - pred AS y FROM {{logged_forecasts}}
    WHERE stage = 'test' AND model_name = 'bigru' AND y IS NOT NULL
), bins AS (
    SELECT *, low + (bin - 1) * ((high - low) / 40) AS bin_low,
           if(bin = 40, high, low + bin * ((high - low) / 40)) AS bin_high
    FROM (
        SELECT series_id, unnest(range(1, 41))::INT AS bin, avg(y) AS residual_mean, stddev_samp(y) AS residual_std,
               min(y) - if(min(y) = max(y), 0.5, 0) AS low, max(y) + if(min(y) = max(y), 0.5, 0) AS high
        FROM observed
        GROUP BY series_id
    )
)
SELECT series_id, bin, bin_low, bin_high, count(*) FILTER (y >= bin_low AND (y < bin_high OR bin = 40)) AS n_days,
       residual_mean, residual_std
FROM bins JOIN observed USING (series_id)
GROUP BY ALL
