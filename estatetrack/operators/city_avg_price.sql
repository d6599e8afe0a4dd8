-- Listing count and area-weighted price per square metre of each city and day.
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
)
SELECT city, snapshot_date, CAST(count(*) AS BIGINT) AS n_listings,
    CAST(CAST(CASE WHEN (CAST(sum(gross_area) * 100 AS HUGEINT)) = 0 THEN NULL ELSE
        ((CAST(sum(total_price) * 100 AS HUGEINT) * 1000000) // (CAST(sum(gross_area) * 100 AS HUGEINT))) + CASE WHEN 2 * ((CAST(sum(total_price) * 100 AS HUGEINT) * 1000000) % (CAST(sum(gross_area) * 100 AS HUGEINT))) > (CAST(sum(gross_area) * 100 AS HUGEINT))
                                       OR (2 * ((CAST(sum(total_price) * 100 AS HUGEINT) * 1000000) % (CAST(sum(gross_area) * 100 AS HUGEINT))) = (CAST(sum(gross_area) * 100 AS HUGEINT)) AND ((CAST(sum(total_price) * 100 AS HUGEINT) * 1000000) // (CAST(sum(gross_area) * 100 AS HUGEINT))) % 2 = 1)
                                  THEN 1 ELSE 0 END END AS DOUBLE) / 100 AS DECIMAL(14, 2)) AS avg_unit_price
FROM snap GROUP BY city, snapshot_date
