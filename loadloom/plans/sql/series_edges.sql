SELECT series_id, 'head' AS edge, (row_number() OVER (PARTITION BY series_id ORDER BY cal_date))::INT AS edge_rank,
       cal_date, electricity_total, tavg
FROM {{known_days}}
QUALIFY edge_rank <= 5
UNION ALL
SELECT series_id, 'tail', (row_number() OVER (PARTITION BY series_id ORDER BY cal_date DESC))::INT AS edge_rank,
       cal_date, electricity_total, tavg
FROM {{known_days}}
QUALIFY edge_rank <= 30
