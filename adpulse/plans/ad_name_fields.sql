-- Positional attributes of each distinct ad name under its naming convention.
WITH n AS (
    SELECT DISTINCT ad_name FROM connector_rows
),
s AS (
    SELECT ad_name, regexp_matches(ad_name, '^B[0-9]{3}') AS new_style,
           string_split(ad_name, ' - ') AS nt, string_split(ad_name, '_') AS lt
    FROM n
)
SELECT ad_name,
       CASE WHEN new_style THEN nt[1] ELSE lt[1] END AS Brief_Number,
       CASE WHEN new_style THEN nt[2] END AS Hook,
       CASE WHEN new_style THEN nt[4] END AS Parent_Brief_Id,
       CASE WHEN new_style THEN nt[5] ELSE lt[6] END AS Angle,
       CASE WHEN new_style THEN nt[7] ELSE lt[7] END AS Copywriter,
       CASE WHEN new_style THEN 'NA' END AS NA_Col,
       CASE WHEN new_style THEN nt[10] END AS Week_Tag,
       CASE WHEN new_style THEN nt[11] END AS Awareness,
       CASE WHEN NOT new_style THEN lt[4] END AS SubAngle,
       CASE WHEN NOT new_style THEN lt[9] END AS Actor,
       CASE WHEN NOT new_style THEN lt[10] END AS Script,
       CASE WHEN NOT new_style THEN lt[11] END AS Mechanism,
       CASE WHEN NOT new_style THEN lt[12] END AS ScrollStopper_3sec_vid_ID,
       CASE WHEN NOT new_style THEN lt[13] END AS Hook_text_3secs_ID,
       CASE WHEN NOT new_style THEN lt[14] END AS RootCause
FROM s
