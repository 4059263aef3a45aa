-- Days on which a daily run would queue a new, higher tier per ad name.
WITH daily AS (
    SELECT ad_name, date,
           sum(spend) AS spend,
           sum(action_values_omni_purchase) AS revenue,
           sum(actions_offsite_conversion_fb_pixel_purchase) AS purchases
    FROM connector_rows
    GROUP BY ad_name, date
),
running AS (
    SELECT ad_name, date,
           sum(spend) OVER w AS running_spend,
           sum(revenue) OVER w AS running_revenue,
           sum(purchases) OVER w AS running_conversions
    FROM daily
    WINDOW w AS (PARTITION BY ad_name ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
leveled AS (
    SELECT *,
           CASE WHEN running_spend >= 1000 AND running_revenue >= 1.6 * running_spend
                THEN CASE WHEN running_spend >= 20000 THEN 3 WHEN running_spend >= 5000 THEN 2 ELSE 1 END
           END AS level
    FROM running
),
firsts AS (
    SELECT ad_name, level, date AS achieved_date,
           running_spend AS spend_at_level, running_revenue AS revenue_at_level,
           running_conversions AS conversions_at_level,
           CASE WHEN running_spend <> 0 THEN CAST(running_revenue AS DOUBLE) / CAST(running_spend AS DOUBLE) END AS roas_at_level
    FROM leveled
    WHERE level IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ad_name, level ORDER BY date) = 1
)
SELECT ad_name, queued_on, CAST(level AS BIGINT) AS level, 'Level ' || level || ' Winner' AS winner_type,
       CAST(running_spend AS DECIMAL(28,4)) AS running_spend, CAST(running_revenue AS DECIMAL(28,4)) AS running_revenue
FROM (
    SELECT ad_name, date AS queued_on, level, running_spend, running_revenue,
           coalesce(max(level) OVER (PARTITION BY ad_name ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior
    FROM leveled
)
WHERE level > prior
