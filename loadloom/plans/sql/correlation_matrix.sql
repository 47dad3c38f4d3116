WITH cells AS (
    SELECT * FROM (
        SELECT series_id, cal_date, electricity_total, tavg, tmax, tmin, prcp, wspd, pres, rhum, tsun,
               is_weekend::DOUBLE AS is_weekend, is_holiday::DOUBLE AS is_holiday,
               month::DOUBLE AS month, dayofweek::DOUBLE AS dayofweek
        FROM {{known_days}} JOIN {{calendar_build}} USING (cal_date)
    ) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (series_id, cal_date))))
), pairs AS (
    SELECT series_id, a.name AS column_a, b.name AS column_b,
           if(b.value IS NULL, NULL, a.value) AS x, if(a.value IS NULL, NULL, b.value) AS y
    FROM cells AS a JOIN cells AS b USING (series_id, cal_date)
)
SELECT series_id, column_a, column_b, count(x) AS n_pairs,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs
GROUP BY ALL
