-- Video plays and average play time in seconds of every landed record.
WITH ws AS (
    -- Unicode white space: tab to carriage return, space, next line, no-break and other spaces.
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32)
        || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w
),
r AS (
    SELECT insight_records.*, ws.w FROM insight_records, ws
)
SELECT account_id, ad_id, page, pos, fetched_at,
       CAST(coalesce(list_sum(list_transform(
           list_filter(coalesce(video_play_actions, []), lambda x: x.action_type = 'video_view'),
           lambda x: coalesce(CASE WHEN regexp_full_match(trim(x.value, w), '[+-]?[0-9]+') THEN TRY_CAST(trim(x.value, w) AS BIGINT) END, 0))), 0) AS BIGINT) AS video_plays,
       coalesce(list_sum(list_transform(coalesce(video_avg_time_watched_actions, []),
           lambda x: coalesce(CASE WHEN regexp_full_match(trim(x.value, w), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(x.value, w) AS DOUBLE) END, 0.0))), 0.0) / 1000.0 AS video_average_play_time
FROM r
