-- uses: checked_companies
SELECT cik, name,
    CASE WHEN name = '' THEN '' ELSE array_to_string(
        [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(name, '\pL+|\PL+')], ''
    ) END AS titled
FROM checked_companies
