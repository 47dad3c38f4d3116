SELECT series_id, column_name, count(*) AS n_rows, count(*) - count(value) AS n_missing,
       (count(value) >= count(*) // 2)::INT AS is_kept
FROM {{measure_values}}
GROUP BY ALL
