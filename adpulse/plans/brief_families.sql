-- Families of briefs linked by iteration, with their ads, winners and money.
WITH RECURSIVE ads AS (
    SELECT *, string_split(ad_name, ' - ')[1] AS brief, string_split(ad_name, ' - ')[4] AS parent
    FROM connector_rows WHERE regexp_matches(ad_name, '^B[0-9]{3}')
),
links AS (
    SELECT brief AS a, parent AS b FROM ads WHERE regexp_matches(parent, '^B[0-9]{3}')
    UNION SELECT parent, brief FROM ads WHERE regexp_matches(parent, '^B[0-9]{3}')
),
reached AS (
    SELECT brief, brief AS other FROM ads
    UNION SELECT r.brief, l.b FROM reached r JOIN links l ON l.a = r.other
),
families AS (SELECT brief, min(other) AS family FROM reached GROUP BY brief),
days AS (
    SELECT ad_name, sum(coalesce(spend, 0)) AS s, sum(coalesce(action_values_omni_purchase, 0)) AS r, date
    FROM ads WHERE date IS NOT NULL GROUP BY ad_name, date
),
winners AS (
    SELECT DISTINCT ad_name FROM (
        SELECT ad_name, sum(s) OVER w AS s, sum(r) OVER w AS r FROM days WINDOW w AS (PARTITION BY ad_name ORDER BY date)
    ) WHERE s >= 1000 AND r >= 1.6 * s
)
SELECT family, count(DISTINCT brief) AS briefs, count(DISTINCT a.ad_name) AS ad_names, count(DISTINCT w.ad_name) AS winners,
       CAST(sum(coalesce(spend, 0)) AS DECIMAL(28,4)) AS spend, CAST(sum(coalesce(action_values_omni_purchase, 0)) AS DECIMAL(28,4)) AS revenue
FROM ads a JOIN families USING (brief) LEFT JOIN winners w ON w.ad_name = a.ad_name
GROUP BY family
