-- Advertising ratios per account and campaign; the account comes from the campaign table.
WITH s AS (
    SELECT c.account_id, r.campaign_id,
           sum(r.spend) AS spend, sum(r.action_values_omni_purchase) AS revenue,
           sum(r.clicks) AS clicks, sum(r.impressions) AS impressions,
           sum(r.actions_offsite_conversion_fb_pixel_purchase) AS purchases
    FROM connector_rows r
    LEFT JOIN campaign_entities c ON c.campaign_id = r.campaign_id
    GROUP BY 1, 2
)
SELECT account_id, campaign_id, CAST(spend AS DECIMAL(28,4)) AS spend, CAST(revenue AS DECIMAL(28,4)) AS revenue,
       CAST(clicks AS BIGINT) AS clicks, CAST(impressions AS BIGINT) AS impressions, CAST(purchases AS BIGINT) AS purchases,
       CASE WHEN impressions <> 0 THEN CAST(clicks AS DOUBLE) / CAST(impressions AS DOUBLE) END AS ctr,
       CASE WHEN clicks <> 0 THEN CAST(spend AS DOUBLE) / CAST(clicks AS DOUBLE) END AS cpc,
       CASE WHEN purchases <> 0 THEN CAST(spend AS DOUBLE) / CAST(purchases AS DOUBLE) END AS cpa,
       CASE WHEN spend <> 0 THEN CAST(revenue AS DOUBLE) / CAST(spend AS DOUBLE) END AS roas
FROM s
