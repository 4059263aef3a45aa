-- Purchase, cart, checkout and video-view counts of every landed record.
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
)
SELECT account_id, ad_id, page, pos, fetched_at, CAST(purchases AS BIGINT) AS purchases,
       CAST(add_to_cart AS BIGINT) AS add_to_cart, CAST(initiated_checkout AS BIGINT) AS initiated_checkout,
       CAST(three_second_video_plays AS BIGINT) AS three_second_video_plays,
       CAST(video_plays_at_100_percent AS BIGINT) AS video_plays_at_100_percent
FROM k
