SELECT series_id, fold, cal_date, row_no,
       CASE WHEN row_no >= last_row - 364 THEN 'test' WHEN row_no >= last_row - 729 THEN 'val' ELSE 'train' END AS split
FROM (
    SELECT *, n - (4 - fold) * 365 AS last_row
    FROM (
        SELECT series_id, cal_date, row_number() OVER (PARTITION BY series_id ORDER BY cal_date) AS row_no,
               count(*) OVER (PARTITION BY series_id) AS n, unnest([1, 2, 3, 4]) AS fold
        FROM {{feature_frame}}
    )
)
WHERE row_no <= last_row AND last_row > 730
