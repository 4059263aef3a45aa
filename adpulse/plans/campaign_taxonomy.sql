-- Campaign type and format of each distinct campaign name.
WITH ws AS (
    -- Unicode white space: tab to carriage return, space, next line, no-break and other spaces.
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32)
        || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w
),
t AS (
    SELECT campaign, trim(campaign, w) AS trimmed
    FROM (SELECT DISTINCT campaign FROM connector_rows), ws
)
SELECT campaign,
       string_split(trimmed, CASE WHEN contains(campaign, '>') THEN '>' ELSE '-' END)[2] AS Campaign_Type,
       string_split(trimmed, CASE WHEN contains(campaign, '>') THEN '>' ELSE '-' END)[3] AS Campaign_Format
FROM t
