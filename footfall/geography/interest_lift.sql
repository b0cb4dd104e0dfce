-- uses: city_totals
SELECT cik, geoname_id, total, margins / everything AS expected, total / expected AS lift
FROM (
    SELECT *, sum(total) OVER (PARTITION BY cik) * sum(total) OVER (PARTITION BY geoname_id) AS margins,
        sum(total) OVER () AS everything
    FROM city_totals
)
WHERE total >= 5 AND total * everything >= 2 * margins
