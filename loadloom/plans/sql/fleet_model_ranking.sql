SELECT model_name, count(*) AS n_series, count(mape) AS n_scored, sum(is_best)::BIGINT AS n_best,
       avg(mape) AS mean_mape, median(mape) AS median_mape, sum(training_time) AS total_training_time
FROM {{model_comparison}}
GROUP BY ALL
