-- uses: line_tiers
SELECT *, abs(reconciliation_diff) < 0.01 AS ties_out
FROM (SELECT coalesce(sum(COLUMNS(* EXCLUDE invoice_ts)), 0) FROM line_tiers)
