WITH split AS (
    SELECT file_name, issued_at,
        [nullif(trim(field, '"'), '') FOR field IN regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1)] AS f
    FROM reissued_lines
    WHERE line_no <> 1 AND line <> ''
)
SELECT file_name, issued_at,
    f[1] AS ip, f[2] AS date, f[3] AS time, f[4] AS zone, f[5] AS cik, f[6] AS accession, f[7] AS extention,
    f[8] AS code, f[9] AS size, f[10] AS idx, f[11] AS norefer, f[12] AS noagent, f[13] AS find,
    f[14] AS crawler, f[15] AS browser
FROM split
