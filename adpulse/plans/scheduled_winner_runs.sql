-- Pairs alerted by the daily runs of 2025-12-01 to 2026-01-04, with the run that alerts each.
WITH runs AS (
    SELECT CAST(unnest(generate_series(DATE '2025-12-01', DATE '2026-01-04', INTERVAL 1 DAY)) AS DATE) AS run_date
),
days AS (
    SELECT ad_name, run_date, date, sum(coalesce(spend, 0)) AS s, sum(coalesce(action_values_omni_purchase, 0)) AS r
    FROM connector_rows, runs
    WHERE ad_name IS NOT NULL AND synced_at < run_date
    GROUP BY ALL
),
running AS (
    SELECT ad_name, run_date, sum(s) OVER w AS s, sum(r) OVER w AS r
    FROM days WINDOW w AS (PARTITION BY ad_name, run_date ORDER BY date)
),
highest AS (
    SELECT ad_name, run_date, max(CASE WHEN s >= 20000 THEN 3 WHEN s >= 5000 THEN 2 ELSE 1 END) AS n
    FROM running WHERE s >= 1000 AND r >= 1.6 * s GROUP BY ALL
),
found AS (
    SELECT ad_name, 'Level ' || n || ' Winner' AS winner_type, min(run_date) AS run_date
    FROM highest h
    -- What was queued before the first run is reported by it, and counts as reported from the second run on.
    WHERE NOT EXISTS (SELECT 1 FROM (SELECT ad_name, winner_type, DATE '2025-12-01' AS since FROM reported_winners
                                     UNION ALL SELECT ad_name, winner_type, DATE '2025-12-02' FROM unreported_winners) l
                      WHERE l.ad_name = h.ad_name AND h.run_date >= l.since
                      AND l.winner_type IN ('Level 1', 'Level 2', 'Level 3') AND CAST(l.winner_type[7] AS INTEGER) >= h.n)
    GROUP BY ad_name, n
),
queued AS (
    SELECT DISTINCT ad_name, winner_type, DATE '2025-12-01' AS run_date FROM unreported_winners
    UNION ALL
    SELECT * FROM found
)
SELECT ad_name, winner_type, min(run_date) AS run_date
FROM queued q
WHERE NOT EXISTS (SELECT 1 FROM reported_winners l
                  WHERE l.ad_name IS NOT DISTINCT FROM q.ad_name AND l.winner_type IS NOT DISTINCT FROM q.winner_type)
GROUP BY ALL
