-- The current version of each ad and day of the connector feed.
SELECT ad_id, date, synced_at, ad_name, spend, action_values_omni_purchase AS revenue,
       actions_offsite_conversion_fb_pixel_purchase AS purchases, clicks, impressions,
       (SELECT count(DISTINCT o.synced_at) FROM connector_rows o WHERE o.ad_id = r.ad_id AND o.date = r.date) AS versions
FROM connector_rows r
QUALIFY row_number() OVER (
    PARTITION BY ad_id, date
    ORDER BY synced_at DESC, spend DESC NULLS LAST, action_values_omni_purchase DESC NULLS LAST,
             actions_offsite_conversion_fb_pixel_purchase DESC NULLS LAST, clicks DESC NULLS LAST,
             impressions DESC NULLS LAST, ad_name DESC NULLS LAST) = 1
