-- Click-through rate of each running ad name's last week and of its best one.
WITH days AS (
    SELECT ad_name, date, sum(coalesce(spend, 0)) AS spend, sum(coalesce(clicks, 0)) AS clicks, sum(coalesce(impressions, 0)) AS impressions
    FROM connector_rows WHERE ad_name IS NOT NULL AND date <= DATE '2025-12-31' GROUP BY ALL
),
weeks AS (
    SELECT e.ad_name, e.date, sum(d.spend) AS spend, sum(d.clicks) / sum(d.impressions) AS ctr
    FROM days e JOIN days d ON d.ad_name = e.ad_name AND d.date BETWEEN e.date - 6 AND e.date
    GROUP BY ALL HAVING sum(d.impressions) >= 1000
),
latest AS (SELECT * FROM weeks QUALIFY row_number() OVER (PARTITION BY ad_name ORDER BY date DESC) = 1),
best AS (SELECT * FROM weeks QUALIFY row_number() OVER (PARTITION BY ad_name ORDER BY ctr DESC, date) = 1)
SELECT ad_name, l.date AS current_day, CAST(l.spend AS DECIMAL(28,4)) AS current_spend, l.ctr AS current_ctr, b.date AS best_day,
       b.ctr AS best_ctr, CASE WHEN b.ctr > 0 THEN 1 - l.ctr / b.ctr END AS decline
FROM latest l JOIN best b USING (ad_name)
WHERE l.date >= DATE '2025-12-25'
