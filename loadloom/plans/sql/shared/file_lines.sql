-- The lines of accepted load files that are not blank; the header is line 1.
WITH lines AS (
    SELECT * EXCLUDE (csv_text, texts), unnest(texts) AS line, generate_subscripts(texts, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS texts FROM load_files)
), fields AS (
    SELECT *, [trim(field, ' ') FOR field IN string_split(line, ',')] AS f FROM lines WHERE trim(line, ' ') <> ''
)
SELECT file_id, series_id, meter_id, received_at, line_no,
       try_strptime(f[1], '%Y-%m-%d %H:%M:%S') AS ts,
       CASE WHEN regexp_full_match(f[2], '-?[0-9]+(\.[0-9]+)?') THEN f[2]::DOUBLE END AS load_mw,
       coalesce(len(f) = 2 AND strftime(ts, '%Y-%m-%d %H:%M:%S') = f[1]
                AND (load_mw IS NOT NULL OR f[2] IN ('', 'NA', 'NaN')), false) AS is_valid
FROM fields
WHERE file_id IN (
    SELECT file_id FROM fields WHERE line_no = 1 AND len(f) = 2 AND f[1] = 'Datetime' AND ends_with(f[2], '_MW')
)
