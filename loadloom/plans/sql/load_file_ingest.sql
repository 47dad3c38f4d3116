SELECT file_id, series_id, meter_id, ts, load_mw FROM {{file_lines}} WHERE is_valid
