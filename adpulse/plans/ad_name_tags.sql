-- Iteration, creative type, editor and product codes of each distinct ad name.
WITH n AS (
    SELECT DISTINCT ad_name FROM connector_rows
)
SELECT ad_name,
       coalesce(upper(nullif(regexp_extract(ad_name, '(?i)(?:^|[\t\n\x{0b}\f\r \-])(IT|NN)(?:[\t\n\x{0b}\f\r \-]|$)', 1), '')), 'NN') AS Iteration_X_NetNew,
       CASE WHEN regexp_matches(ad_name, '^B[0-9]{3}')
            THEN upper(nullif(regexp_extract(ad_name, '(?i)(Mini A|B|V|MF|L)', 1), ''))
            ELSE upper(nullif(regexp_extract(ad_name, '(?i)(F|G|D|E|X)', 1), '')) END AS CreativeType,
       upper(nullif(regexp_extract(ad_name, '(?i)(B|A|L|O|H)', 1), '')) AS Editor,
       upper(nullif(regexp_extract(ad_name, '(?i)(IO|THS)', 1), '')) AS Product
FROM n
