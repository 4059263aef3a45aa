-- Spend and revenue per ad name and calendar month.
SELECT ad_name, strftime(date, '%Y-%m') AS month_year,
       CAST(sum(spend) AS DECIMAL(28,4)) AS monthly_spend,
       CAST(sum(action_values_omni_purchase) AS DECIMAL(28,4)) AS monthly_revenue
FROM connector_rows
GROUP BY 1, 2
