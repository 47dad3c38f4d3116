-- The days with a total, as y, beside their calendar attributes.
SELECT series_id, electricity_total AS y, tavg, calendar.*
FROM {{known_days}} JOIN {{calendar_build}} AS calendar USING (cal_date)
WHERE electricity_total IS NOT NULL
