SELECT file_id, files.series_id,
       (count(line_no) > 0)::INT AS is_accepted,
       count(*) FILTER (is_valid) AS n_valid,
       count(*) FILTER (is_valid AND load_mw IS NULL) AS n_missing,
       count(*) FILTER (line_no > 1 AND NOT is_valid) AS n_rejected,
       min(ts) FILTER (is_valid) AS first_ts,
       max(ts) FILTER (is_valid) AS last_ts
FROM load_files AS files LEFT JOIN {{file_lines}} USING (file_id)
GROUP BY ALL
