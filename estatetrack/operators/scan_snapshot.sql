-- The chosen row of every listing, city and day, its stored copies and whether the day before was captured.
WITH snap AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY city, snapshot_date, listing_id ORDER BY crawled_at DESC) AS rn
        FROM listing_snapshots
    ) WHERE rn = 1
),
days AS (SELECT DISTINCT city, snapshot_date FROM listing_snapshots),
compared AS (
    SELECT d.city, d.snapshot_date FROM days d
    JOIN days p ON p.city = d.city AND p.snapshot_date = d.snapshot_date - 1
),
copies AS (SELECT city, snapshot_date, listing_id, count(*) AS n_rows FROM listing_snapshots GROUP BY ALL)
SELECT s.*, CAST(c.n_rows AS BIGINT) AS n_rows,
    EXISTS (SELECT 1 FROM days p WHERE p.city = s.city AND p.snapshot_date = s.snapshot_date - 1) AS previous_day_captured
FROM snap s JOIN copies c USING (city, snapshot_date, listing_id)
