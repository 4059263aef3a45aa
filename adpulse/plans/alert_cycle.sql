-- One alert per pending queued pair, fields from its latest queue row.
SELECT ad_name, winner_type, campaign_name, spend, revenue, roas, achieved_date, bonus, creative_facebook_url
FROM unreported_winners q
WHERE NOT EXISTS (
    SELECT 1 FROM reported_winners r
    WHERE r.ad_name IS NOT DISTINCT FROM q.ad_name AND r.winner_type IS NOT DISTINCT FROM q.winner_type
)
QUALIFY row_number() OVER (PARTITION BY ad_name, winner_type ORDER BY queued_at DESC) = 1
