-- The parsed rows of the log, and, with an issued_at, those of the corrected files.
-- uses: issue_rows
SELECT
    file_name,
    issued_at,
    CASE WHEN regexp_full_match(file_name, 'log\d{8}\.csv\.gz') AND file_name[4:7] <> '0000'
        THEN try_strptime(file_name[4:11], '%Y%m%d')::DATE END AS date,
    CASE WHEN regexp_full_match(log.date, '\d{4}-\d\d-\d\d') AND log.date[1:4] <> '0000'
        AND regexp_full_match(time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        THEN try_cast(log.date || ' ' || time AS TIMESTAMP) END AS requested_at,
    ip,
    left(ip, -4) || '.0' AS address,
    CASE WHEN length(cik) > 9 THEN ltrim(string_split(accession, '-')[1], '0') ELSE left(cik, -2) END AS cik,
    accession,
    extention AS document,
    try_cast(regexp_extract(code, '^(\d{1,15})(\.0)?$', 1) AS BIGINT) AS status,
    try_cast(regexp_extract(size, '^(\d{1,15})(\.0)?$', 1) AS BIGINT) AS bytes,
    CASE idx WHEN '1.0' THEN true WHEN '0.0' THEN false END AS is_index,
    CASE crawler WHEN '1.0' THEN true WHEN '0.0' THEN false END AS is_crawler,
    struct_pack(
        ip, log.date, time, zone, log.cik, accession, extention, code, size,
        idx, norefer, noagent, find, crawler, browser
    ) AS fields
FROM (FROM access_log UNION ALL BY NAME FROM issue_rows) AS log
