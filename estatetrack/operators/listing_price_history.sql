-- Every price a listing showed: one row per listing and day on which its price changed.
WITH snapshot AS (
    SELECT * FROM listing_snapshots
    QUALIFY row_number() OVER (PARTITION BY city, snapshot_date, listing_id ORDER BY crawled_at DESC) = 1
),
linked AS (
    SELECT city, listing_id, snapshot_date, total_price,
           lag(total_price) OVER (PARTITION BY city, listing_id ORDER BY snapshot_date) AS old_total_price
    FROM snapshot
),
periods AS (
    SELECT *, count(*) FILTER (WHERE old_total_price IS NULL OR total_price <> old_total_price)
                  OVER (PARTITION BY city, listing_id ORDER BY snapshot_date) AS period
    FROM linked
)
SELECT city, listing_id, min(snapshot_date) AS snapshot_date, arg_min(total_price, snapshot_date) AS total_price,
       arg_min({'p': old_total_price}, snapshot_date).p AS old_total_price, max(snapshot_date) AS last_shown
FROM periods
GROUP BY city, listing_id, period
