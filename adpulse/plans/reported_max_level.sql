-- Highest tier already reported per ad name, decoded from exact ledger labels.
SELECT ad_name,
       CAST(max(CASE winner_type WHEN 'Level 1' THEN 1 WHEN 'Level 2' THEN 2 WHEN 'Level 3' THEN 3 END) AS BIGINT) AS max_level_overall
FROM reported_winners
GROUP BY ad_name
