-- Requested accounts with no fallback record in the fetch range.
SELECT account_id, account_name
FROM ad_accounts a
WHERE NOT EXISTS (
    SELECT 1 FROM insight_records r
    WHERE r.account_id = a.account_id
      AND CAST(try_strptime(substr(r.date_start, 1, 10), '%Y-%m-%d') AS DATE) BETWEEN DATE '2025-07-01' AND DATE '2025-12-31'
)
