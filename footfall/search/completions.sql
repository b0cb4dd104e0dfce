-- uses: name_words, daily_facts
WITH offers AS (
    SELECT DISTINCT left(word, n) AS typed, cik,
        (SELECT coalesce(sum(count), 0)::BIGINT FROM daily_facts WHERE daily_facts.cik = name_words.cik) AS requests
    FROM name_words JOIN range(3, 6) AS lengths(n) ON length(word) >= n
)
SELECT typed, cik, (row_number() OVER (PARTITION BY typed ORDER BY requests DESC, cik))::INTEGER AS rank, requests
FROM offers
QUALIFY rank <= 10
