-- Connector rows created on or before the run date, or without a creation time.
WITH m AS (
    SELECT ad_id, ad_name, date, ad_created_time, synced_at, regexp_extract(ad_created_time, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$', ['d', 't', 'f', 'z']) AS g
    FROM connector_rows
),
ts AS (
    SELECT *,
           CASE WHEN g.d <> '' THEN
               try_strptime(g.d || ' ' || CASE WHEN g.t = '' THEN '00:00:00' ELSE g.t END, '%Y-%m-%d %H:%M:%S')
               - to_minutes(CASE WHEN g.z IN ('', 'Z') THEN 0
                                 ELSE (CASE WHEN g.z[1] = '-' THEN -1 ELSE 1 END)
                                      * (CAST(g.z[2:3] AS INTEGER) * 60 + CAST(right(g.z, 2) AS INTEGER)) END)
           END AS created_utc
    FROM m
)
SELECT ad_id, ad_name, date, ad_created_time, synced_at
FROM ts
WHERE ad_created_time IS NULL OR CAST(created_utc AS DATE) <= DATE '2025-12-31'
