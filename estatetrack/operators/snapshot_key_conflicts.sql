-- Listing keys stored more than once for a city and day.
WITH exact AS (SELECT city, snapshot_date, listing_id, crawled_at, url, district, subarea, community, layout, total_price, unit_price, gross_area, inner_area, orientation, floor_level, total_floors, layout_structure, building_type, building_structure, usage, ownership_type, holding_period, listed_on, decoration, elevator_ratio, heating, has_elevator, tenure, water, electricity, title_sharing, mortgage, count(*) AS copies FROM listing_snapshots GROUP BY ALL)
SELECT city, snapshot_date, listing_id, CAST(sum(copies) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct_rows,
    CAST(count(DISTINCT total_price) AS BIGINT) AS n_prices, min(crawled_at) AS first_crawled_at, max(crawled_at) AS last_crawled_at,
    CAST(max(crawled_at) AS DATE) > snapshot_date AS late
FROM exact GROUP BY city, snapshot_date, listing_id HAVING sum(copies) > 1
