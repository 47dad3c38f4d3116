WITH readings AS (
    SELECT * FROM {{study_readings}} WHERE load_mw IS NOT NULL
), hours AS (
    SELECT cal_date, hour(ts) AS clock_hour, sum(load_mw) AS mw, max(sum(load_mw)) OVER (PARTITION BY cal_date) AS peak
    FROM readings
    GROUP BY cal_date, clock_hour
)
SELECT cal_date, n_series, count(*) AS n_hours, sum(mw) AS system_total, max(mw) AS system_peak,
       min(mw) AS system_valley, (min(clock_hour) FILTER (peak - mw <= 1e-6))::INT AS peak_hour
FROM hours JOIN (SELECT cal_date, count(DISTINCT series_id) AS n_series FROM readings GROUP BY ALL) USING (cal_date)
GROUP BY ALL
