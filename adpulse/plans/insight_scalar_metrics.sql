-- Typed metrics and start date of every landed fallback record.
WITH ws AS (
    -- Unicode white space: tab to carriage return, space, next line, no-break and other spaces.
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32)
        || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w
),
r AS (
    SELECT insight_records.*, ws.w FROM insight_records, ws
)
SELECT account_id, coalesce(ad_id, '') AS ad_id, coalesce(ad_name, '') AS ad_name, page, pos, fetched_at,
       CAST(try_strptime(substr(date_start, 1, 10), '%Y-%m-%d') AS DATE) AS day,
       coalesce(CASE WHEN regexp_full_match(trim(spend, w), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(spend, w) AS DECIMAL(18,4)) END, 0) AS spend,
       coalesce(CASE WHEN regexp_full_match(trim(clicks, w), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(clicks, w) AS DOUBLE) END, 0.0) AS clicks,
       coalesce(CASE WHEN regexp_full_match(trim(inline_link_clicks, w), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(inline_link_clicks, w) AS DOUBLE) END, 0.0) AS link_clicks,
       coalesce(CASE WHEN regexp_full_match(trim(impressions, w), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(impressions, w) AS DOUBLE) END, 0.0) AS impressions
FROM r
