WITH entries AS (
    SELECT station_id, unnest(times) AS written, generate_subscripts(times, 1) AS i,
           unnest(measures[1]) AS tavg, unnest(measures[2]) AS tmax, unnest(measures[3]) AS tmin,
           unnest(measures[4]) AS prcp, unnest(measures[5]) AS wspd, unnest(measures[6]) AS pres,
           unnest(measures[7]) AS rhum, unnest(measures[8]) AS tsun, response_id, fetched_at
    FROM {{response_lists}}
    WHERE http_status = 200
)
SELECT * EXCLUDE (written, i)
FROM (SELECT station_id, try_cast(written AS DATE) AS cal_date, * EXCLUDE (station_id) FROM entries)
WHERE strftime(cal_date, '%Y-%m-%d') = written
QUALIFY row_number() OVER (PARTITION BY station_id, cal_date ORDER BY fetched_at DESC, response_id DESC, i DESC) = 1
