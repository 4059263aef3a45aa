-- Ads of each feed per account and day, and the spend of ads that only the fallback feed has.
WITH ws AS (
    -- Unicode white space: tab to carriage return, space, next line, no-break and other spaces.
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32)
        || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w
),
r AS (
    SELECT insight_records.*, ws.w FROM insight_records, ws
),
c AS (
    SELECT DISTINCT e.account_id, cr.date AS day, cr.ad_id
    FROM connector_rows cr JOIN campaign_entities e ON e.campaign_id = cr.campaign_id
    WHERE cr.date BETWEEN DATE '2025-07-01' AND DATE '2025-12-31'
),
f AS (
    SELECT account_id, CAST(try_strptime(substr(date_start, 1, 10), '%Y-%m-%d') AS DATE) AS day, ad_id,
           coalesce(CASE WHEN regexp_full_match(trim(spend, w), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                         THEN TRY_CAST(trim(spend, w) AS DECIMAL(18,4)) END, 0) AS spend
    FROM r
    WHERE CAST(try_strptime(substr(date_start, 1, 10), '%Y-%m-%d') AS DATE) BETWEEN DATE '2025-07-01' AND DATE '2025-12-31'
      AND ad_id <> ''
    QUALIFY row_number() OVER (PARTITION BY account_id, ad_id, CAST(try_strptime(substr(date_start, 1, 10), '%Y-%m-%d') AS DATE)
                               ORDER BY fetched_at DESC, page, pos) = 1
),
b AS (
    SELECT coalesce(c.account_id, f.account_id) AS account_id, coalesce(c.day, f.day) AS day,
           c.ad_id AS synced, f.ad_id AS landed, f.spend
    FROM c FULL JOIN f ON c.account_id = f.account_id AND c.day = f.day AND c.ad_id = f.ad_id
)
SELECT account_id, day, count(synced) AS connector_ads, count(landed) AS fallback_ads,
       count(*) FILTER (synced IS NULL) AS missing_ads,
       CAST(coalesce(sum(spend) FILTER (synced IS NULL), 0) AS DECIMAL(28,4)) AS missing_spend,
       CASE WHEN count(synced) = 0 THEN 'outage' WHEN count(*) FILTER (synced IS NULL) > 0 THEN 'partial' ELSE 'complete' END AS status
FROM b GROUP BY 1, 2
