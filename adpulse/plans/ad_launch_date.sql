-- Planned launch date of new-style ads from the week tag in their names.
WITH n AS (
    SELECT DISTINCT ad_name FROM connector_rows
)
SELECT ad_name,
       CASE WHEN regexp_matches(ad_name, '^B[0-9]{3}') AND regexp_extract(ad_name, 'WK\s?([0-9]+)', 1) <> ''
            THEN CAST(DATE '2025-01-01' + INTERVAL (7 * (CAST(regexp_extract(ad_name, 'WK\s?([0-9]+)', 1) AS BIGINT) - 1)) DAY AS DATE)
       END AS Ad_Launch_Date
FROM n
