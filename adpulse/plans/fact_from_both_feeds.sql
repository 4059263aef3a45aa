-- Connector rows that pass the creation filter, and fallback rows of account-days without any connector row.
WITH ws AS (
    -- Unicode white space: tab to carriage return, space, next line, no-break and other spaces.
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32)
        || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w
),
c AS (
    SELECT cr.*, e.account_id,
           regexp_extract(ad_created_time, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$', ['d', 't', 'f', 'z']) AS g
    FROM connector_rows cr LEFT JOIN campaign_entities e ON e.campaign_id = cr.campaign_id
),
p AS (
    SELECT *,
           CASE WHEN g.d <> '' THEN
               try_strptime(g.d || ' ' || CASE WHEN g.t = '' THEN '00:00:00' ELSE g.t END, '%Y-%m-%d %H:%M:%S')
               - to_minutes(CASE WHEN g.z IN ('', 'Z') THEN 0
                                 ELSE (CASE WHEN g.z[1] = '-' THEN -1 ELSE 1 END)
                                      * (CAST(g.z[2:3] AS INTEGER) * 60 + CAST(right(g.z, 2) AS INTEGER)) END)
           END AS created_utc
    FROM c
),
r AS (
    SELECT i.*, w, CAST(try_strptime(substr(date_start, 1, 10), '%Y-%m-%d') AS DATE) AS day,
           trim(list_filter(coalesce(actions, []), lambda x: x.action_type = 'purchase')[1].value, w) AS bought
    FROM insight_records i, ws
),
f AS (
    SELECT *,
           coalesce(CASE WHEN regexp_full_match(bought, '[+-]?[0-9]+') THEN TRY_CAST(bought AS BIGINT) END, 0) AS purchases,
           trim(list_filter(coalesce(action_values, []), lambda x: x.action_type IN ('purchase', 'omni_purchase') AND coalesce(CASE WHEN regexp_full_match(trim(x.value, w), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(x.value, w) AS DOUBLE) END > 0, false))[1].value, w) AS value,
           trim(list_filter(coalesce(cost_per_action_type, []), lambda x: x.action_type IN ('purchase', 'omni_purchase') AND (CASE WHEN regexp_full_match(trim(x.value, w), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(x.value, w) AS DECIMAL(18,8)) END) IS NOT NULL)[1].value, w) AS cost
    FROM r
    WHERE day IS NOT NULL AND ad_id <> ''
    QUALIFY row_number() OVER (PARTITION BY account_id, ad_id, day ORDER BY fetched_at DESC, page, pos) = 1
)
SELECT 'primary' AS source, account_id, ad_id, ad_name, date, spend, action_values_omni_purchase AS revenue,
       actions_offsite_conversion_fb_pixel_purchase AS purchases
FROM p WHERE ad_created_time IS NULL OR CAST(created_utc AS DATE) <= DATE '2025-12-31'
UNION ALL
SELECT 'fallback', account_id, ad_id, coalesce(ad_name, ''), day,
       coalesce(CASE WHEN regexp_full_match(trim(spend, w), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(spend, w) AS DECIMAL(18,4)) END, 0),
       CASE WHEN value IS NOT NULL THEN CAST(value AS DECIMAL(18,4))
            WHEN purchases > 0 AND cost IS NOT NULL
            THEN CAST(round(CAST(purchases AS DECIMAL(18,0)) * CAST(cost AS DECIMAL(18,8)), 2) AS DECIMAL(18,4))
            ELSE 0 END,
       purchases
FROM f WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.account_id = f.account_id AND c.date = f.day)
