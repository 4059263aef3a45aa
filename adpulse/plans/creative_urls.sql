-- Creative landing URL and thumbnail per ad from its latest lookup.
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
)
SELECT ad_id, creative_url, thumbnail_url FROM urls
