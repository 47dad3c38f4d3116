SELECT series_id, season, count(*) AS n_days, avg(y) AS mean_total,
       list_position(['spring', 'summer', 'autumn', 'winter'], season) AS season_order
FROM {{known_totals}}
GROUP BY ALL
