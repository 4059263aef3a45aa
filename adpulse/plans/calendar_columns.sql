-- Sunday-start week and days since creation per distinct (date, creation time).
WITH p AS (
    SELECT DISTINCT date, ad_created_time FROM connector_rows
),
m AS (
    SELECT date, ad_created_time, regexp_extract(ad_created_time, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$', ['d', 't', 'f', 'z']) AS g
    FROM p
),
ts AS (
    SELECT date, ad_created_time,
           CASE WHEN g.d <> '' THEN
               try_strptime(g.d || ' ' || CASE WHEN g.t = '' THEN '00:00:00' ELSE g.t END, '%Y-%m-%d %H:%M:%S')
               - to_minutes(CASE WHEN g.z IN ('', 'Z') THEN 0
                                 ELSE (CASE WHEN g.z[1] = '-' THEN -1 ELSE 1 END)
                                      * (CAST(g.z[2:3] AS INTEGER) * 60 + CAST(right(g.z, 2) AS INTEGER)) END)
           END AS created_utc
    FROM m
)
SELECT date, ad_created_time,
       CAST(date - CAST(dayofweek(date) AS INTEGER) AS DATE) AS Week_First_Day,
       CAST(DATE '2025-12-31' - CAST(created_utc AS DATE) AS BIGINT) AS Days_Till_Creative_Launched
FROM ts
