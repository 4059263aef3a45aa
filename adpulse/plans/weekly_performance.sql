-- Weekly totals and ROAS per ad name, weeks starting Sunday.
WITH s AS (
    SELECT CAST(date - CAST(dayofweek(date) AS INTEGER) AS DATE) AS week_start, ad_name,
           sum(spend) AS spend, sum(action_values_omni_purchase) AS revenue,
           sum(actions_offsite_conversion_fb_pixel_purchase) AS purchases
    FROM connector_rows
    GROUP BY 1, 2
)
SELECT week_start, ad_name, CAST(spend AS DECIMAL(28,4)) AS spend, CAST(revenue AS DECIMAL(28,4)) AS revenue,
       CAST(purchases AS BIGINT) AS purchases,
       CASE WHEN spend <> 0 THEN CAST(revenue AS DOUBLE) / CAST(spend AS DOUBLE) END AS roas
FROM s
