-- The feature frame with each row's split.
SELECT *, CASE WHEN row_number() OVER dated <= floor(0.7::DOUBLE * count(*) OVER series) THEN 'train'
               WHEN row_number() OVER dated <= floor(0.85::DOUBLE * count(*) OVER series) THEN 'val'
               ELSE 'test' END AS split
FROM {{feature_frame}}
WINDOW series AS (PARTITION BY series_id), dated AS (PARTITION BY series_id ORDER BY cal_date)
