-- Days of the fetch range on which an account with data has no record.
WITH seen AS (
    SELECT DISTINCT account_id, CAST(try_strptime(substr(date_start, 1, 10), '%Y-%m-%d') AS DATE) AS day
    FROM insight_records
    WHERE CAST(try_strptime(substr(date_start, 1, 10), '%Y-%m-%d') AS DATE) BETWEEN DATE '2025-07-01' AND DATE '2025-12-31'
),
spine AS (
    SELECT a.account_id, CAST(d.day AS DATE) AS day
    FROM (SELECT DISTINCT account_id FROM seen) a,
         generate_series(TIMESTAMP '2025-07-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY) AS d(day)
)
SELECT account_id, day FROM spine
EXCEPT
SELECT account_id, day FROM seen
