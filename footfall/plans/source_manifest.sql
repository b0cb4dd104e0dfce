WITH days AS (
    SELECT day::DATE AS log_date, year(day)::INTEGER AS year, quarter(day)::INTEGER AS quarter,
        year(day) || '/Qtr' || quarter(day) || strftime(day, '/log%Y%m%d.zip') AS source_path,
        strftime(day, 'log%Y%m%d.csv.gz') AS target_file
    FROM generate_series(DATE '2016-01-01', DATE '2016-12-31', INTERVAL 1 DAY) AS calendar(day)
)
SELECT *,
    (SELECT count(*) FROM log_archives WHERE ends_with('/' || archive_path, '/' || source_path)) AS archives,
    (SELECT count(*) FROM access_log WHERE file_name = target_file) AS log_rows
FROM days
