-- One row per day and measure, null values included.
SELECT * FROM {{known_days}}
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (series_id, cal_date))))
