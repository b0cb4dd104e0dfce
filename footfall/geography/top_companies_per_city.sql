-- uses: city_totals, company_names
SELECT geoname_id, cik, (row_number() OVER (PARTITION BY geoname_id ORDER BY total DESC, cik))::INTEGER AS rank,
    total, total / sum(total) OVER (PARTITION BY geoname_id) AS share, company_name
FROM city_totals LEFT JOIN company_names USING (cik)
QUALIFY rank <= 20
