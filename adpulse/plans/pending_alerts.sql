-- Queued (ad name, tier) pairs without a ledger row, null-safe.
SELECT q.ad_name, q.winner_type, CAST(count(*) AS BIGINT) AS queued_rows, max(q.queued_at) AS latest_queued_at
FROM unreported_winners q
WHERE NOT EXISTS (
    SELECT 1 FROM reported_winners r
    WHERE r.ad_name IS NOT DISTINCT FROM q.ad_name AND r.winner_type IS NOT DISTINCT FROM q.winner_type
)
GROUP BY q.ad_name, q.winner_type
