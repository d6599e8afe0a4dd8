-- Distinct geocoding addresses of the snapshot rows with their city and row count.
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
SELECT c.city_name || '市' || s.district || '区' || s.community AS address, min(s.city) AS city, CAST(count(*) AS BIGINT) AS n_rows
FROM snap s JOIN cities c USING (city)
WHERE c.city_name || '市' || s.district || '区' || s.community IS NOT NULL
GROUP BY 1
