-- Daily metrics per ad id with the hierarchy taken from the entity tables.
WITH d AS (
    SELECT ad_id, date, sum(spend) AS spend, sum(action_values_omni_purchase) AS revenue,
           sum(impressions) AS impressions, sum(clicks) AS clicks
    FROM connector_rows
    GROUP BY ad_id, date
)
SELECT d.ad_id, d.date, a.adset_id, s.campaign_id, c.account_id, a.name AS ad_entity_name,
       c.name AS campaign_entity_name, acc.currency,
       CAST(d.spend AS DECIMAL(28,4)) AS spend, CAST(d.revenue AS DECIMAL(28,4)) AS revenue,
       CAST(d.impressions AS BIGINT) AS impressions, CAST(d.clicks AS BIGINT) AS clicks
FROM d
LEFT JOIN ad_entities a ON a.ad_id = d.ad_id
LEFT JOIN adset_entities s ON s.adset_id = a.adset_id
LEFT JOIN campaign_entities c ON c.campaign_id = s.campaign_id
LEFT JOIN ad_accounts acc ON acc.account_id = c.account_id
