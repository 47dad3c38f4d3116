SELECT response_id, station_id,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'bad_status'
            WHEN NOT is_object THEN 'bad_json'
            WHEN times IS NULL THEN 'no_daily'
            WHEN list_bool_and([coalesce(len(m) = len(times), false) FOR m IN measures]) THEN 'ok'
            ELSE 'ragged' END AS verdict,
       CASE WHEN verdict IN ('ok', 'ragged') THEN len(times) END AS n_days,
       (8 * n_days - list_sum([coalesce(list_count(m[1:len(times)]), 0) FOR m IN measures]))::BIGINT AS n_missing
FROM {{response_lists}}
