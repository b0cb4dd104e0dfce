-- uses: titled_names
SELECT cik, arg_min(titled, name) AS company_name FROM titled_names GROUP BY cik
