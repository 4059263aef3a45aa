-- New highest tiers per ad name above anything reported and not yet in the ledger.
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
),
highest AS (
    SELECT ad_name, level, 'Level ' || level || ' Winner' AS winner_type, achieved_date
    FROM firsts
    QUALIFY row_number() OVER (PARTITION BY ad_name ORDER BY level DESC) = 1
),
hist AS (
    SELECT ad_name, max(CASE winner_type WHEN 'Level 1' THEN 1 WHEN 'Level 2' THEN 2 WHEN 'Level 3' THEN 3 END) AS lvl
    FROM reported_winners
    GROUP BY ad_name
)
SELECT h.ad_name, CAST(h.level AS BIGINT) AS level, h.winner_type, h.achieved_date
FROM highest h
LEFT JOIN hist ON hist.ad_name = h.ad_name
WHERE h.level > coalesce(hist.lvl, 0)
  AND NOT EXISTS (
      SELECT 1 FROM reported_winners r WHERE r.ad_name = h.ad_name AND r.winner_type = h.winner_type
  )
