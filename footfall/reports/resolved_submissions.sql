-- uses: company_names
WITH typed AS (
    SELECT request_id, CASE WHEN search_method = 'cik' THEN keyword ELSE company_selector END AS cik,
        CASE WHEN regexp_full_match(start_date, '\d{4}-\d\d-\d\d') AND start_date >= '0001'
            THEN try_cast(start_date AS DATE) END AS start_date,
        CASE WHEN regexp_full_match(end_date, '\d{4}-\d\d-\d\d') AND end_date >= '0001'
            THEN try_cast(end_date AS DATE) END AS end_date
    FROM report_requests
)
SELECT typed.*,
    CASE WHEN coalesce(cik, '') = '' THEN 'no_company' WHEN start_date IS NULL OR end_date IS NULL THEN 'bad_date'
        WHEN start_date > end_date THEN 'reversed' ELSE 'ok' END AS status,
    company_name,
    CASE WHEN status = 'ok' THEN 'From ' || start_date || ' to ' || end_date END AS period
FROM typed LEFT JOIN company_names USING (cik)
