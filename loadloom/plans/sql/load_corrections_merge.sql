WITH corrections AS (
    SELECT series_id, meter_id, ts, load_mw FROM {{file_lines}}
    WHERE is_valid AND load_mw IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY series_id, meter_id, ts ORDER BY received_at DESC, file_id DESC) = 1
), corrected AS (
    SELECT series_id, ts, load_mw, true AS is_correction FROM corrections
    UNION ALL
    SELECT series_id, ts, load_mw, false FROM {{study_readings}} ANTI JOIN corrections USING (series_id, meter_id, ts)
)
SELECT series_id, ts::DATE AS cal_date,
       coalesce(sum(load_mw), 0) AS electricity_total, avg(load_mw) AS electricity_mean,
       max(load_mw) AS electricity_max, min(load_mw) AS electricity_min, count(*) FILTER (is_correction) AS n_corrected
FROM corrected
WHERE ts::DATE BETWEEN DATE '2004-10-02' AND DATE '2018-08-02'
GROUP BY ALL
