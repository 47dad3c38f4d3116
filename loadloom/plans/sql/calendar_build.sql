WITH days AS (
    SELECT unnest(generate_series(make_date(least(year(min(cal_date)), 2004), 1, 1),
                                  make_date(greatest(year(max(cal_date)), 2018), 12, 31), INTERVAL 1 DAY))::DATE AS d
    FROM daily_history
), stand_ins AS (
    -- A Friday stands in for the Saturday after it, and a Monday for the Sunday before it.
    SELECT d, isodow(d) - 1 AS weekday, (day(d) + 6) // 7 AS nth,
           [strftime(d, '%m-%d'),
            strftime(d + CASE isodow(d) WHEN 5 THEN 1 WHEN 1 THEN -1 ELSE 0 END, '%m-%d')] AS dates
    FROM days
)
SELECT d AS cal_date, year(d)::INT AS year, month(d)::INT AS month, day(d)::INT AS day, weekday::INT AS dayofweek,
       dayofyear(d)::INT AS dayofyear, quarter(d)::INT AS quarter, weekofyear(d)::INT AS weekofyear,
       CASE WHEN month(d) IN (3, 4, 5) THEN 'spring' WHEN month(d) IN (6, 7, 8) THEN 'summer'
            WHEN month(d) IN (9, 10, 11) THEN 'autumn' ELSE 'winter' END AS season,
       (weekday >= 5)::INT AS is_weekend,
       (weekday < 5 AND (list_has_any(dates, ['01-01', '07-04', '11-11', '12-25'])
                         OR list_contains(dates, '06-19') AND year(d) >= 2021)
        OR weekday = 0 AND (month(d) = 1 AND nth = 3 AND year(d) >= 1986 OR month(d) = 2 AND nth = 3
                            OR month(d) = 5 AND month(d + 7) = 6
                            OR month(d) = 9 AND nth = 1 OR month(d) = 10 AND nth = 2)
        OR weekday = 3 AND month(d) = 11 AND nth = 4)::INT AS is_holiday,
       (is_weekend = 0 AND is_holiday = 0)::INT AS is_workday,
       sin(2 * pi() * month(d) / 12) AS month_sin, cos(2 * pi() * month(d) / 12) AS month_cos,
       sin(2 * pi() * weekday / 7) AS dayofweek_sin, cos(2 * pi() * weekday / 7) AS dayofweek_cos
FROM stand_ins
