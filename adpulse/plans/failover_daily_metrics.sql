-- Connector spend per account, ad and day; fallback rows for account-days the connector lacks.
WITH ws AS (
    -- Unicode white space: tab to carriage return, space, next line, no-break and other spaces.
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32)
        || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w
),
r AS (
    SELECT insight_records.*, ws.w FROM insight_records, ws
),
p AS (
    SELECT c.account_id, cr.ad_id, cr.date AS day, 'primary' AS source,
           CAST(sum(cr.spend) AS DECIMAL(28,4)) AS spend, CAST(count(*) AS BIGINT) AS rows
    FROM connector_rows cr LEFT JOIN campaign_entities c ON c.campaign_id = cr.campaign_id
    GROUP BY 1, 2, 3
),
f AS (
    SELECT account_id, ad_id, CAST(try_strptime(substr(date_start, 1, 10), '%Y-%m-%d') AS DATE) AS day, 'fallback' AS source,
           CAST(coalesce(CASE WHEN regexp_full_match(trim(spend, w), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(spend, w) AS DECIMAL(18,4)) END, 0) AS DECIMAL(28,4)) AS spend, CAST(1 AS BIGINT) AS rows
    FROM r
    WHERE CAST(try_strptime(substr(date_start, 1, 10), '%Y-%m-%d') AS DATE) IS NOT NULL AND ad_id IS NOT NULL AND ad_id <> ''
    QUALIFY row_number() OVER (PARTITION BY account_id, ad_id, CAST(try_strptime(substr(date_start, 1, 10), '%Y-%m-%d') AS DATE) ORDER BY fetched_at DESC, page, pos) = 1
)
SELECT * FROM p
UNION ALL
SELECT * FROM f
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.account_id = f.account_id AND p.day = f.day)
