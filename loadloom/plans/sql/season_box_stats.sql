WITH boxes AS (
    SELECT *, quantile_cont(y, 0.25) OVER box AS low, median(y) OVER box AS middle,
           quantile_cont(y, 0.75) OVER box AS high
    FROM {{known_totals}}
    WINDOW box AS (PARTITION BY series_id, season)
)
SELECT series_id, season, count(*) AS n_days, low AS q1, middle AS median, high AS q3,
       least(low, min(y) FILTER (y >= low - 1.5 * (high - low))) AS whisker_low,
       greatest(high, max(y) FILTER (y <= high + 1.5 * (high - low))) AS whisker_high,
       count(*) FILTER (y NOT BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low)) AS n_outliers
FROM boxes
GROUP BY series_id, season, low, middle, high
