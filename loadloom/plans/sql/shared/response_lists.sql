-- Each weather response once, with its list of times and its eight lists of measures.
SELECT response_id, station_id, fetched_at, http_status,
       coalesce(json_type(document) = 'OBJECT', false) AS is_object,
       from_json(document -> '$.daily.time', '["VARCHAR"]') AS times,
       [from_json(json_extract(document, '$.daily.' || name), '["DOUBLE"]') FOR name IN [
           'temperature_2m_mean', 'temperature_2m_max', 'temperature_2m_min', 'precipitation_sum',
           'wind_speed_10m_max', 'surface_pressure_mean', 'relative_humidity_2m_mean', 'sunshine_duration'
       ]] AS measures
FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS document FROM weather_responses)
