-- Untracked calendar days strictly inside each city's tracked span.
WITH tracked AS (
    SELECT city, snapshot_date FROM summary_history UNION SELECT city, snapshot_date FROM listing_snapshots
),
span AS (SELECT city, min(snapshot_date) AS lo, max(snapshot_date) AS hi FROM tracked GROUP BY city),
cal AS (
    SELECT city, CAST(unnest(generate_series(lo + 1, hi - 1, INTERVAL 1 DAY)) AS DATE) AS d
    FROM span WHERE hi - lo > 1
)
SELECT city, d AS missing_date FROM cal
WHERE NOT EXISTS (SELECT 1 FROM tracked t WHERE t.city = cal.city AND t.snapshot_date = cal.d)
