-- Greatest non-NULL raw link per ad name.
SELECT ad_name, max(link_url) AS max_ad_creative_link
FROM connector_rows
WHERE link_url IS NOT NULL
GROUP BY ad_name
