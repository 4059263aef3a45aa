-- Creative URL and thumbnail on every (account, ad, day) of the fallback records.
WITH latest AS (
    SELECT ad_id, status, creative
    FROM creative_responses
    QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY fetched_at DESC) = 1
),
urls AS (
    SELECT ad_id,
           CASE WHEN status = 200 AND creative IS NOT NULL THEN coalesce(
               nullif(creative.object_story_spec.link_data.link, ''),
               nullif(creative.object_story_spec.video_data.link, ''),
               'https://www.facebook.com/' || nullif(creative.effective_object_story_id, ''),
               '') ELSE '' END AS creative_url,
           CASE WHEN status = 200 AND creative IS NOT NULL THEN coalesce(
               nullif(creative.thumbnail_url, ''), nullif(creative.image_url, ''), '') ELSE '' END AS thumbnail_url
    FROM latest
),
keys AS (
    SELECT DISTINCT account_id, ad_id, CAST(try_strptime(substr(date_start, 1, 10), '%Y-%m-%d') AS DATE) AS day
    FROM insight_records
    WHERE ad_id IS NOT NULL AND ad_id <> ''
)
SELECT k.account_id, k.ad_id, k.day, coalesce(u.creative_url, '') AS creative_url, coalesce(u.thumbnail_url, '') AS thumbnail_url
FROM keys k LEFT JOIN urls u ON u.ad_id = k.ad_id
