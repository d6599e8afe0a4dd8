-- Today's snapshot rows whose listing was absent yesterday.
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
retained AS (
    SELECT n.*, o.total_price AS old_total_price, o.unit_price AS old_unit_price
    FROM snap n
    JOIN snap o ON o.city = n.city AND o.listing_id = n.listing_id AND o.snapshot_date = n.snapshot_date - 1
),
added AS (
    SELECT n.* FROM snap n JOIN compared c USING (city, snapshot_date)
    WHERE NOT EXISTS (SELECT 1 FROM snap o WHERE o.city = n.city AND o.listing_id = n.listing_id
                      AND o.snapshot_date = n.snapshot_date - 1)
),
removed AS (
    SELECT o.* REPLACE (c.snapshot_date AS snapshot_date)
    FROM snap o JOIN compared c ON c.city = o.city AND o.snapshot_date = c.snapshot_date - 1
    WHERE NOT EXISTS (SELECT 1 FROM snap n WHERE n.city = o.city AND n.listing_id = o.listing_id
                      AND n.snapshot_date = c.snapshot_date)
),
moved AS (
    SELECT *,
        CASE WHEN total_price < old_total_price THEN 'drop' WHEN total_price > old_total_price THEN 'rise' END AS change_kind,
        abs(total_price - old_total_price) AS change_amount,
        CAST(CASE WHEN (CAST(old_total_price * 100 AS HUGEINT)) = 0 THEN NULL ELSE
        ((CAST(abs(total_price - old_total_price) * 100 AS HUGEINT) * 10000) // (CAST(old_total_price * 100 AS HUGEINT))) + CASE WHEN 2 * ((CAST(abs(total_price - old_total_price) * 100 AS HUGEINT) * 10000) % (CAST(old_total_price * 100 AS HUGEINT))) > (CAST(old_total_price * 100 AS HUGEINT))
                                       OR (2 * ((CAST(abs(total_price - old_total_price) * 100 AS HUGEINT) * 10000) % (CAST(old_total_price * 100 AS HUGEINT))) = (CAST(old_total_price * 100 AS HUGEINT)) AND ((CAST(abs(total_price - old_total_price) * 100 AS HUGEINT) * 10000) // (CAST(old_total_price * 100 AS HUGEINT))) % 2 = 1)
                                  THEN 1 ELSE 0 END END AS DECIMAL(38, 0)) AS pct_hundredths
    FROM retained
),
priced AS (
    SELECT * EXCLUDE (pct_hundredths),
        CAST(CAST(pct_hundredths AS DOUBLE) / 100 AS DECIMAL(8, 2)) AS change_pct
    FROM moved WHERE change_kind IS NOT NULL
)
SELECT city, snapshot_date, listing_id, crawled_at, url, district, subarea, community, layout, total_price, unit_price, gross_area, inner_area, orientation, floor_level, total_floors, layout_structure, building_type, building_structure, usage, ownership_type, holding_period, listed_on, decoration, elevator_ratio, heating, has_elevator, tenure, water, electricity, title_sharing, mortgage FROM added
