-- One row per absence of a listing between two captured days that show it.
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
numbered AS (SELECT city, snapshot_date, row_number() OVER (PARTITION BY city ORDER BY snapshot_date) AS day_no FROM days),
rows AS (
    SELECT s.city, s.listing_id, s.snapshot_date, s.total_price, n.day_no,
        lag(n.day_no) OVER (PARTITION BY s.city, s.listing_id ORDER BY s.snapshot_date) AS prev_no,
        lag(s.total_price) OVER (PARTITION BY s.city, s.listing_id ORDER BY s.snapshot_date) AS prev_price
    FROM snap s JOIN numbered n USING (city, snapshot_date)
)
SELECT r.city, r.listing_id, g.snapshot_date AS gone_from, r.snapshot_date AS back_on,
    CAST(r.day_no - r.prev_no - 1 AS INTEGER) AS n_days, r.prev_price AS price_before, r.total_price AS price_after
FROM rows r JOIN numbered g ON g.city = r.city AND g.day_no = r.prev_no + 1
WHERE r.day_no - r.prev_no > 1
