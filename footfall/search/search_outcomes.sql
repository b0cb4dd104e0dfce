-- uses: checked_companies
SELECT keyword, searches, count(name) AS matched_names, count(DISTINCT cik) AS matched_companies,
    min(name) AS first_name
FROM (
    SELECT upper(replace(keyword, 'ß', 'SS')) AS keyword, count(*) AS searches
    FROM report_requests WHERE search_method = 'name' AND keyword IS NOT NULL GROUP BY 1
)
LEFT JOIN checked_companies ON name LIKE '%' || keyword || '%'
GROUP BY ALL
