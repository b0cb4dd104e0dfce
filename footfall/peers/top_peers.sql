-- uses: move_counts
SELECT cik, peer_cik, (row_number() OVER (PARTITION BY cik ORDER BY moves DESC, peer_cik))::INTEGER AS rank,
    moves, moves / sum(moves) OVER (PARTITION BY cik) AS share
FROM move_counts
QUALIFY rank <= 10
