-- Earliest non-NULL identifying attributes and the latest date per ad name.
SELECT ad_name,
       first(ad_id ORDER BY date, ad_id, ad_id) FILTER (WHERE ad_id IS NOT NULL) AS ad_id,
       first(campaign_id ORDER BY date, ad_id, campaign_id) FILTER (WHERE campaign_id IS NOT NULL) AS campaign_id,
       first(campaign ORDER BY date, ad_id, campaign) FILTER (WHERE campaign IS NOT NULL) AS campaign_name,
       first(adset_id ORDER BY date, ad_id, adset_id) FILTER (WHERE adset_id IS NOT NULL) AS adset_id,
       first(adset_name ORDER BY date, ad_id, adset_name) FILTER (WHERE adset_name IS NOT NULL) AS adset_name,
       max(date) AS latest_date
FROM connector_rows
GROUP BY ad_name
