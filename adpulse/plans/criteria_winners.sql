-- Names passing the KPI winner rule (CPA <= 40, spend >= 500, >= 10 conversions).
WITH s AS (
    SELECT ad_name, sum(impressions) AS impressions, sum(clicks) AS clicks, sum(spend) AS spend,
           sum(actions_offsite_conversion_fb_pixel_purchase) AS purchases,
           sum(action_values_omni_purchase) AS revenue
    FROM connector_rows
    GROUP BY ad_name
),
k AS (
    SELECT ad_name, spend, purchases,
           CASE WHEN impressions <> 0 THEN CAST(clicks AS DOUBLE) / CAST(impressions AS DOUBLE) END AS ctr,
           CASE WHEN spend <> 0 THEN CAST(revenue AS DOUBLE) / CAST(spend AS DOUBLE) END AS roas,
           CASE WHEN purchases <> 0 THEN CAST(spend AS DOUBLE) / CAST(purchases AS DOUBLE) END AS cpa
    FROM s
)
SELECT ad_name, CAST(spend AS DECIMAL(28,4)) AS spend, CAST(purchases AS BIGINT) AS purchases, ctr, roas, cpa
FROM k
WHERE ctr >= 0.02 AND roas >= 2 AND cpa <= 40 AND spend >= 500 AND purchases >= 10
