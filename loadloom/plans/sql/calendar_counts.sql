SELECT series_id, first_date, last_date, count(*) AS n_days, sum(is_holiday)::BIGINT AS n_holidays,
       sum(is_weekend)::BIGINT AS n_weekend_days, sum(is_workday)::BIGINT AS n_workdays,
       count(*) - any_value(spans.n_days) AS n_absent
FROM {{series_summary}} AS spans JOIN {{calendar_build}} ON cal_date BETWEEN first_date AND last_date
GROUP BY ALL
