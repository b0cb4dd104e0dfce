-- uses: top_cities_per_company
SELECT * FROM top_cities_per_company WHERE cik = '7204418'
