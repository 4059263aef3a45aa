-- Purchase, checkout and cart values of every landed record, with the cost fallback.
WITH ws AS (
    -- Unicode white space: tab to carriage return, space, next line, no-break and other spaces.
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32)
        || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w
),
r AS (
    SELECT insight_records.*, ws.w FROM insight_records, ws
),
c AS (
    SELECT *,
           coalesce(CASE WHEN regexp_full_match(trim(list_filter(coalesce(actions, []), lambda x: x.action_type = 'purchase')[1].value, w), '[+-]?[0-9]+') THEN TRY_CAST(trim(list_filter(coalesce(actions, []), lambda x: x.action_type = 'purchase')[1].value, w) AS BIGINT) END, 0) AS purchases,
           coalesce(CASE WHEN regexp_full_match(trim(list_filter(coalesce(actions, []), lambda x: x.action_type = 'add_to_cart')[1].value, w), '[+-]?[0-9]+') THEN TRY_CAST(trim(list_filter(coalesce(actions, []), lambda x: x.action_type = 'add_to_cart')[1].value, w) AS BIGINT) END, 0) AS add_to_cart,
           coalesce(CASE WHEN regexp_full_match(trim(list_filter(coalesce(actions, []), lambda x: x.action_type = 'omni_initiated_checkout')[1].value, w), '[+-]?[0-9]+') THEN TRY_CAST(trim(list_filter(coalesce(actions, []), lambda x: x.action_type = 'omni_initiated_checkout')[1].value, w) AS BIGINT) END, 0) AS c1,
           coalesce(CASE WHEN regexp_full_match(trim(list_filter(coalesce(actions, []), lambda x: x.action_type = 'offsite_conversion.fb_pixel_initiate_checkout')[1].value, w), '[+-]?[0-9]+') THEN TRY_CAST(trim(list_filter(coalesce(actions, []), lambda x: x.action_type = 'offsite_conversion.fb_pixel_initiate_checkout')[1].value, w) AS BIGINT) END, 0) AS c2,
           coalesce(CASE WHEN regexp_full_match(trim(list_filter(coalesce(actions, []), lambda x: x.action_type = 'initiations')[1].value, w), '[+-]?[0-9]+') THEN TRY_CAST(trim(list_filter(coalesce(actions, []), lambda x: x.action_type = 'initiations')[1].value, w) AS BIGINT) END, 0) AS c3,
           coalesce(CASE WHEN regexp_full_match(trim(list_filter(coalesce(actions, []), lambda x: x.action_type = 'video_view')[1].value, w), '[+-]?[0-9]+') THEN TRY_CAST(trim(list_filter(coalesce(actions, []), lambda x: x.action_type = 'video_view')[1].value, w) AS BIGINT) END, 0) AS three_second_video_plays,
           coalesce(CASE WHEN regexp_full_match(trim(list_filter(coalesce(video_p100_watched_actions, []), lambda x: x.action_type = 'video_p100_watched')[1].value, w), '[+-]?[0-9]+') THEN TRY_CAST(trim(list_filter(coalesce(video_p100_watched_actions, []), lambda x: x.action_type = 'video_p100_watched')[1].value, w) AS BIGINT) END, 0) AS video_plays_at_100_percent
    FROM r
),
k AS (
    SELECT *, coalesce(nullif(c1, 0), nullif(c2, 0), c3) AS initiated_checkout FROM c
),
v AS (
    SELECT *,
           list_filter(coalesce(action_values, []), lambda x: x.action_type IN ('purchase', 'omni_purchase') AND coalesce(CASE WHEN regexp_full_match(trim(x.value, w), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(x.value, w) AS DOUBLE) END > 0, false))[1].value AS purchase_direct,
           list_filter(coalesce(cost_per_action_type, []), lambda x: x.action_type IN ('purchase', 'omni_purchase') AND (CASE WHEN regexp_full_match(trim(x.value, w), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(x.value, w) AS DECIMAL(18,8)) END) IS NOT NULL)[1].value AS purchase_cost,
           list_filter(coalesce(action_values, []), lambda x: x.action_type IN ('omni_initiated_checkout', 'offsite_conversion.fb_pixel_initiate_checkout', 'initiations') AND coalesce(CASE WHEN regexp_full_match(trim(x.value, w), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(x.value, w) AS DOUBLE) END > 0, false))[1].value AS checkout_direct,
           list_filter(coalesce(cost_per_action_type, []), lambda x: x.action_type IN ('omni_initiated_checkout', 'offsite_conversion.fb_pixel_initiate_checkout', 'initiations') AND (CASE WHEN regexp_full_match(trim(x.value, w), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(x.value, w) AS DECIMAL(18,8)) END) IS NOT NULL)[1].value AS checkout_cost,
           list_filter(coalesce(action_values, []), lambda x: x.action_type IN ('omni_add_to_cart', 'add_to_cart') AND coalesce(CASE WHEN regexp_full_match(trim(x.value, w), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(x.value, w) AS DOUBLE) END > 0, false))[1].value AS cart_direct,
           list_filter(coalesce(cost_per_action_type, []), lambda x: x.action_type IN ('omni_add_to_cart', 'add_to_cart') AND (CASE WHEN regexp_full_match(trim(x.value, w), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(x.value, w) AS DECIMAL(18,8)) END) IS NOT NULL)[1].value AS cart_cost
    FROM k
)
SELECT account_id, ad_id, page, pos, fetched_at,
       CASE WHEN purchase_direct IS NOT NULL THEN CAST(trim(purchase_direct, w) AS DECIMAL(18,4))
            WHEN purchases > 0 AND purchase_cost IS NOT NULL
            THEN CAST(round(CAST(purchases AS DECIMAL(18,0)) * CAST(trim(purchase_cost, w) AS DECIMAL(18,8)), 2) AS DECIMAL(18,4))
            ELSE CAST(0 AS DECIMAL(18,4)) END AS purchase_value,
       CASE WHEN checkout_direct IS NOT NULL THEN CAST(trim(checkout_direct, w) AS DECIMAL(18,4))
            WHEN initiated_checkout > 0 AND checkout_cost IS NOT NULL
            THEN CAST(round(CAST(initiated_checkout AS DECIMAL(18,0)) * CAST(trim(checkout_cost, w) AS DECIMAL(18,8)), 2) AS DECIMAL(18,4))
            ELSE CAST(0 AS DECIMAL(18,4)) END AS checkout_value,
       CASE WHEN cart_direct IS NOT NULL THEN CAST(trim(cart_direct, w) AS DECIMAL(18,4))
            WHEN add_to_cart > 0 AND cart_cost IS NOT NULL
            THEN CAST(round(CAST(add_to_cart AS DECIMAL(18,0)) * CAST(trim(cart_cost, w) AS DECIMAL(18,8)), 2) AS DECIMAL(18,4))
            ELSE CAST(0 AS DECIMAL(18,4)) END AS cart_value
FROM v
