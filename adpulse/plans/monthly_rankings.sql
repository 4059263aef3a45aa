-- Revenue rank within each month among names that spent at least 100 that month.
WITH monthly AS (
    SELECT ad_name, strftime(date, '%Y-%m') AS month_year,
           sum(spend) AS monthly_spend, sum(action_values_omni_purchase) AS monthly_revenue
    FROM connector_rows
    GROUP BY 1, 2
)
SELECT month_year, ad_name, CAST(monthly_revenue AS DECIMAL(28,4)) AS monthly_revenue,
       CAST(row_number() OVER (PARTITION BY month_year ORDER BY monthly_revenue DESC NULLS LAST, ad_name ASC NULLS FIRST) AS BIGINT) AS revenue_rank
FROM monthly
WHERE monthly_spend >= 100
