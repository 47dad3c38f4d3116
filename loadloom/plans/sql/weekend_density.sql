WITH loads AS (
    SELECT series_id, if(is_weekend = 1, 'weekend', 'weekday') AS day_type, y FROM {{known_totals}}
), grids AS (
    SELECT *, low - 2 * bandwidth + point * (high - low + 4 * bandwidth) / 99 AS grid_value
    FROM (
        SELECT series_id, day_type, unnest(range(100))::INT AS point,
               stddev_samp(y) * pow(count(*), -0.2) AS bandwidth, min(y) AS low, max(y) AS high
        FROM loads
        GROUP BY series_id, day_type
        HAVING count(DISTINCT y) > 1
    )
)
SELECT series_id, day_type, point, bandwidth, grid_value,
       avg(exp(-pow((grid_value - y) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density
FROM grids JOIN loads USING (series_id, day_type)
GROUP BY ALL
