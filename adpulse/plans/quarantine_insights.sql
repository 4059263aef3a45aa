-- Landed records with unreadable values, and the names of their faulty columns.
SELECT * FROM (
    SELECT account_id, fetched_at, page, pos, ad_id, concat_ws(', ',
        CASE WHEN coalesce(ad_id, '') = '' THEN 'ad_id' END,
        CASE WHEN NOT coalesce(regexp_full_match(spend, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*'), false) THEN 'spend' END,
        CASE WHEN NOT coalesce(regexp_full_match(clicks, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*'), false) THEN 'clicks' END,
        CASE WHEN NOT coalesce(regexp_full_match(impressions, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*'), false) THEN 'impressions' END,
        CASE WHEN NOT coalesce(regexp_full_match(date_start[1:10], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T].*)?'), false)
               OR try_cast(regexp_extract(date_start, '^[0-9]+-[0-9]+-[0-9]+') AS DATE) IS NULL THEN 'date_start' END,
        CASE WHEN len(list_filter(coalesce(actions, []), lambda e: coalesce(e.action_type = 'purchase', false)
                  AND NOT coalesce(regexp_full_match(e.value, '\s*[+-]?[0-9]+\s*'), false))) > 0 THEN 'actions' END,
        CASE WHEN len(list_filter(coalesce(action_values, []), lambda e: coalesce(e.action_type IN ('purchase', 'omni_purchase'), false)
                  AND NOT coalesce(regexp_full_match(e.value, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*'), false))) > 0
             THEN 'action_values' END) AS faults
    FROM insight_records
) WHERE faults <> ''
