-- Advertising ratios per ad set and per ad, names and account from the hierarchy tables.
WITH s AS (
    SELECT CASE WHEN grouping(ad_id) = 1 THEN 'adset' ELSE 'ad' END AS level, campaign_id, adset_id, ad_id,
           sum(spend) AS spend, sum(action_values_omni_purchase) AS revenue, sum(clicks) AS clicks,
           sum(impressions) AS impressions, sum(actions_offsite_conversion_fb_pixel_purchase) AS purchases
    FROM connector_rows
    GROUP BY GROUPING SETS ((campaign_id, adset_id), (campaign_id, adset_id, ad_id))
)
SELECT s.level, c.account_id, s.campaign_id, s.adset_id, s.ad_id,
       CASE WHEN s.level = 'ad' THEN a.name ELSE t.name END AS name,
       CAST(spend AS DECIMAL(28,4)) AS spend, CAST(revenue AS DECIMAL(28,4)) AS revenue,
       CAST(clicks AS BIGINT) AS clicks, CAST(impressions AS BIGINT) AS impressions, CAST(purchases AS BIGINT) AS purchases,
       CASE WHEN impressions <> 0 THEN CAST(clicks AS DOUBLE) / CAST(impressions AS DOUBLE) END AS ctr,
       CASE WHEN clicks <> 0 THEN CAST(spend AS DOUBLE) / CAST(clicks AS DOUBLE) END AS cpc,
       CASE WHEN purchases <> 0 THEN CAST(spend AS DOUBLE) / CAST(purchases AS DOUBLE) END AS cpa,
       CASE WHEN spend <> 0 THEN CAST(revenue AS DOUBLE) / CAST(spend AS DOUBLE) END AS roas,
       CASE WHEN clicks <> 0 THEN CAST(purchases AS DOUBLE) / CAST(clicks AS DOUBLE) END AS conversion_rate
FROM s
LEFT JOIN campaign_entities c ON c.campaign_id = s.campaign_id
LEFT JOIN adset_entities t ON t.adset_id = s.adset_id
LEFT JOIN ad_entities a ON a.ad_id = s.ad_id
