-- Creative strategist of each distinct ad name.
WITH n AS (
    SELECT DISTINCT ad_name FROM connector_rows
)
SELECT ad_name,
       CASE WHEN contains(lower(ad_name), 'lc') THEN 'strategist_a'
            WHEN contains(lower(ad_name), 'addo') THEN 'strategist_b'
            WHEN contains(lower(ad_name), 'cppn') THEN 'strategist_c'
            WHEN contains(lower(ad_name), 'jkk') THEN 'strategist_b'
            WHEN NOT regexp_matches(ad_name, '^B[0-9]{3}') THEN string_split(ad_name, '_')[6]
       END AS CreativeStrategist
FROM n
