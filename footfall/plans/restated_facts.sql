-- uses: daily_facts, issue_facts
SELECT * FROM daily_facts
WHERE strftime(date, 'log%Y%m%d.csv.gz') NOT IN (SELECT file_name FROM reissued_lines)
UNION ALL
SELECT * EXCLUDE (file_name, issued_at) FROM issue_facts
WHERE issued_at = (SELECT max(issued_at) FROM reissued_lines WHERE file_name = issue_facts.file_name)
