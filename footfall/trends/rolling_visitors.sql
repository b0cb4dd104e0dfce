-- uses: counted_requests
WITH visits AS (SELECT DISTINCT country_iso_code AS country, date AS day, ip FROM counted_requests)
SELECT country_iso_code, date, count(DISTINCT ip) FILTER (day = date) AS visitors_1,
    count(DISTINCT ip) FILTER (day > date - 7) AS visitors_7, count(DISTINCT ip) AS visitors_28
FROM (SELECT DISTINCT country_iso_code, date FROM counted_requests)
JOIN visits ON country IS NOT DISTINCT FROM country_iso_code AND day BETWEEN date - 27 AND date
GROUP BY ALL
