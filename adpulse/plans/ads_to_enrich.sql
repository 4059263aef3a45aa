-- Distinct non-empty ad ids of the fallback records.
SELECT DISTINCT ad_id FROM insight_records WHERE ad_id IS NOT NULL AND ad_id <> ''
