-- One creative URL and thumbnail per ad name from the fallback feed.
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
links AS (
    SELECT r.ad_name, coalesce(u.creative_url, '') AS creative_url, coalesce(u.thumbnail_url, '') AS thumbnail_url
    FROM insight_records r LEFT JOIN urls u ON u.ad_id = r.ad_id
)
SELECT ad_name, creative_url, thumbnail_url
FROM links
QUALIFY row_number() OVER (PARTITION BY ad_name ORDER BY creative_url DESC, thumbnail_url DESC) = 1
