-- uses: top_peers
WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.cik, b.cik AS voter, a.moves + b.moves AS weight
    FROM top_peers AS a JOIN top_peers AS b ON a.peer_cik = b.cik AND b.peer_cik = a.cik
), ballots AS MATERIALIZED (
    SELECT * FROM links UNION ALL SELECT cik, cik, max(weight) FROM links GROUP BY cik
), labels(step, cik, community) AS (
    SELECT DISTINCT 0, cik, cik FROM links
    UNION ALL
    SELECT step + 1, ballots.cik, community
    FROM labels JOIN ballots ON voter = labels.cik
    WHERE step < 10
    GROUP BY step, ballots.cik, community
    QUALIFY row_number() OVER (PARTITION BY ballots.cik ORDER BY sum(weight) DESC, community) = 1
)
SELECT cik, community, count(*) OVER (PARTITION BY community) AS members FROM labels WHERE step = 10
