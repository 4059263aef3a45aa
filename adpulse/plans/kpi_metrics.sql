-- Advertising ratios per ad name, each a ratio of sums.
WITH s AS (
    SELECT ad_name,
           sum(impressions) AS impressions, sum(clicks) AS clicks, sum(spend) AS spend,
           sum(actions_offsite_conversion_fb_pixel_purchase) AS purchases,
           sum(action_values_omni_purchase) AS revenue
    FROM connector_rows
    GROUP BY ad_name
)
SELECT ad_name, CAST(impressions AS BIGINT) AS impressions, CAST(clicks AS BIGINT) AS clicks,
       CAST(spend AS DECIMAL(28,4)) AS spend, CAST(purchases AS BIGINT) AS purchases,
       CAST(revenue AS DECIMAL(28,4)) AS revenue,
       CASE WHEN impressions <> 0 THEN CAST(clicks AS DOUBLE) / CAST(impressions AS DOUBLE) END AS ctr,
       CASE WHEN clicks <> 0 THEN CAST(spend AS DOUBLE) / CAST(clicks AS DOUBLE) END AS cpc,
       CASE WHEN purchases <> 0 THEN CAST(spend AS DOUBLE) / CAST(purchases AS DOUBLE) END AS cpa,
       CASE WHEN spend <> 0 THEN CAST(revenue AS DOUBLE) / CAST(spend AS DOUBLE) END AS roas,
       CASE WHEN clicks <> 0 THEN CAST(purchases AS DOUBLE) / CAST(clicks AS DOUBLE) END AS conversion_rate
FROM s
