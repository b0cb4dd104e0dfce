-- uses: daily_facts, restated_facts
SELECT date, cik, geoname_id, coalesce(was.count, 0) AS old_count, coalesce(now.count, 0) AS new_count,
    CASE WHEN was.count IS NULL THEN 'added' WHEN now.count IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM daily_facts AS was FULL JOIN restated_facts AS now USING (date, cik, geoname_id)
WHERE was.count IS DISTINCT FROM now.count
