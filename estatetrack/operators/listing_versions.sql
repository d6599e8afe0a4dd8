-- One row per listing and longest run of captured days on which nothing about it changed.
WITH snapshot AS (
    SELECT * FROM listing_snapshots
    QUALIFY row_number() OVER (PARTITION BY city, snapshot_date, listing_id ORDER BY crawled_at DESC) = 1
),
captured AS (
    SELECT city, snapshot_date, row_number() OVER (PARTITION BY city ORDER BY snapshot_date) AS day_no
    FROM (SELECT DISTINCT city, snapshot_date FROM listing_snapshots)
),
-- Days of the same values and version have the same difference between both numbers.
numbered AS (
    SELECT s.*, c.day_no - row_number() OVER (
        PARTITION BY city, listing_id, url, district, subarea, community, layout, total_price, unit_price,
    gross_area, inner_area, orientation, floor_level, total_floors, layout_structure, building_type,
    building_structure, usage, ownership_type, holding_period, listed_on, decoration, elevator_ratio, heating,
    has_elevator, tenure, water, electricity, title_sharing, mortgage
        ORDER BY snapshot_date) AS run
    FROM snapshot s JOIN captured c USING (city, snapshot_date)
)
SELECT city, listing_id, min(snapshot_date) AS valid_from, max(snapshot_date) AS valid_to, url, district,
    subarea, community, layout, total_price, unit_price, gross_area, inner_area, orientation, floor_level,
    total_floors, layout_structure, building_type, building_structure, usage, ownership_type, holding_period,
    listed_on, decoration, elevator_ratio, heating, has_elevator, tenure, water, electricity, title_sharing,
    mortgage
FROM numbered
GROUP BY city, listing_id, run, url, district, subarea, community, layout, total_price, unit_price,
    gross_area, inner_area, orientation, floor_level, total_floors, layout_structure, building_type,
    building_structure, usage, ownership_type, holding_period, listed_on, decoration, elevator_ratio, heating,
    has_elevator, tenure, water, electricity, title_sharing, mortgage
