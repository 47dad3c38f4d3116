WITH trends AS (
    SELECT series_id, cal_date, y, (row_number() OVER (PARTITION BY series_id ORDER BY cal_date) - 1) % 365 AS phase,
           CASE WHEN count(*) OVER centred = 365 THEN avg(y) OVER centred END AS trend
    FROM {{known_totals}}
    WINDOW centred AS (PARTITION BY series_id ORDER BY cal_date ROWS BETWEEN 182 PRECEDING AND 182 FOLLOWING)
    QUALIFY count(*) OVER (PARTITION BY series_id) >= 730
), phases AS (
    SELECT series_id, phase, avg(y - trend) - avg(avg(y - trend)) OVER (PARTITION BY series_id) AS seasonal
    FROM trends
    GROUP BY series_id, phase
)
SELECT series_id, cal_date, y AS observed, trend, seasonal, y - trend - seasonal AS residual
FROM trends JOIN phases USING (series_id, phase)
