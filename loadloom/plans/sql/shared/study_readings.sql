-- The readings of the study period, with null for NaN.
SELECT * REPLACE (if(isfinite(load_mw), load_mw, NULL) AS load_mw), ts::DATE AS cal_date
FROM hourly_load
WHERE ts::DATE BETWEEN DATE '2004-10-02' AND DATE '2018-08-02'
