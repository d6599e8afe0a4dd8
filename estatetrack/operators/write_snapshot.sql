-- The stored snapshot: the latest crawl of every listing, city and day.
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
SELECT city, snapshot_date, listing_id, crawled_at, url, district, subarea, community, layout, total_price, unit_price, gross_area, inner_area, orientation, floor_level, total_floors, layout_structure, building_type, building_structure, usage, ownership_type, holding_period, listed_on, decoration, elevator_ratio, heating, has_elevator, tenure, water, electricity, title_sharing, mortgage FROM snap
