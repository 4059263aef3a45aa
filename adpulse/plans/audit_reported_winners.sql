-- Highest reported level of each name beside the level that the current connector rows give it.
WITH current_rows AS (
    SELECT * FROM connector_rows
    QUALIFY row_number() OVER (
        PARTITION BY ad_id, date
        ORDER BY synced_at DESC, spend DESC NULLS LAST, action_values_omni_purchase DESC NULLS LAST,
                 actions_offsite_conversion_fb_pixel_purchase DESC NULLS LAST, clicks DESC NULLS LAST,
                 impressions DESC NULLS LAST, ad_name DESC NULLS LAST) = 1
),
days AS (
    SELECT ad_name, date, sum(coalesce(spend, 0)) AS s, sum(coalesce(action_values_omni_purchase, 0)) AS r FROM current_rows GROUP BY ALL
),
running AS (SELECT ad_name, sum(s) OVER w AS s, sum(r) OVER w AS r FROM days WINDOW w AS (PARTITION BY ad_name ORDER BY date)),
levels AS (
    SELECT ad_name, max(CASE WHEN s >= 20000 THEN 3 WHEN s >= 5000 THEN 2 ELSE 1 END) AS level
    FROM running WHERE s >= 1000 AND r >= 1.6 * s GROUP BY ALL
),
claims AS (
    SELECT ad_name, max(CAST(regexp_extract(lower(winner_type), 'level ([1-3])', 1) AS BIGINT)) AS claimed
    FROM reported_winners
    WHERE ad_name IS NOT NULL AND regexp_full_match(lower(winner_type), '\s*level [1-3]( winner)?\s*')
    GROUP BY ALL
)
SELECT ad_name, claimed AS claimed_level, CAST(coalesce(level, 0) AS BIGINT) AS actual_level,
       CAST([0, 25, 50, 150][claimed + 1] - [0, 25, 50, 150][coalesce(level, 0) + 1] AS BIGINT) AS overpaid
FROM claims LEFT JOIN levels USING (ad_name)
