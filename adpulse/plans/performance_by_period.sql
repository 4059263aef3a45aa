-- Monthly totals by account and campaign with account, month and grand subtotals.
SELECT CAST(date_trunc('month', r.date) AS DATE) AS period, c.account_id, r.campaign_id,
       CAST(grouping(CAST(date_trunc('month', r.date) AS DATE)) + grouping(c.account_id) + grouping(r.campaign_id) AS INTEGER) AS grouping_level,
       CAST(sum(r.spend) AS DECIMAL(28,4)) AS spend,
       CAST(sum(r.action_values_omni_purchase) AS DECIMAL(28,4)) AS revenue,
       CAST(sum(r.clicks) AS BIGINT) AS clicks,
       CAST(sum(r.impressions) AS BIGINT) AS impressions
FROM connector_rows r
LEFT JOIN campaign_entities c ON c.campaign_id = r.campaign_id
GROUP BY ROLLUP (CAST(date_trunc('month', r.date) AS DATE), c.account_id, r.campaign_id)
