WITH latest AS (
    SELECT series_id, meter_id, date_trunc('hour', ts) AS measured, load_mw
    FROM {{study_readings}}
    WHERE load_mw IS NOT NULL
    QUALIFY received_at = max(received_at) OVER (PARTITION BY series_id, meter_id, measured)
), hours AS (
    SELECT series_id, meter_id, measured, avg(DISTINCT load_mw) AS load_mw FROM latest GROUP BY ALL
), spans AS (
    SELECT series_id, meter_id, unnest(generate_series(min(measured), max(measured), INTERVAL 1 HOUR)) AS hour_start
    FROM hours
    GROUP BY series_id, meter_id
)
SELECT spans.*, load_mw, date_diff('hour', measured, hour_start) AS age_hours
FROM spans ASOF JOIN hours
    ON spans.series_id = hours.series_id AND spans.meter_id = hours.meter_id AND hour_start >= measured
