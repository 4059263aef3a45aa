-- First arrival of each (account, fetch, ad, day) of the landed records.
SELECT account_id, fetched_at, coalesce(ad_id, '') AS ad_id, CAST(try_strptime(substr(date_start, 1, 10), '%Y-%m-%d') AS DATE) AS day, page, pos
FROM insight_records
QUALIFY row_number() OVER (PARTITION BY account_id, fetched_at, coalesce(ad_id, ''), CAST(try_strptime(substr(date_start, 1, 10), '%Y-%m-%d') AS DATE) ORDER BY page, pos) = 1
