-- Stored pages labelled by kind, city, slug, band, page number and listing ID from the URL.
WITH parts AS (
    SELECT fetch_id, url, snapshot_date, attempt, fetched_at, html IS NOT NULL AS fetch_ok,
        nullif(split_part(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:@]*)', 1), '.', 1), '') AS city,
        regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^?#]*)', 1) AS path
    FROM crawl_pages
),
kinds AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(path, '/ershoufang/') THEN 'index'
            WHEN regexp_full_match(path, '/ershoufang/[a-z]+/?') THEN 'district'
            WHEN regexp_full_match(path, '/ershoufang/[a-z]+/p[0-9]+') THEN 'band'
            WHEN regexp_full_match(path, '/ershoufang/[a-z]+/pg[0-9]+p[0-9]+') THEN 'list'
            WHEN regexp_full_match(path, '/ershoufang/[0-9]+\.html') THEN 'detail'
            WHEN regexp_full_match(path, '/fangjia') THEN 'city_market'
            WHEN regexp_full_match(path, '/fangjia/[a-z]+/?') THEN 'district_market'
            ELSE 'other'
        END AS page_kind
    FROM parts
)
SELECT fetch_id, url, snapshot_date, attempt, fetched_at, city, page_kind,
    CASE WHEN page_kind IN ('district', 'band', 'list') THEN regexp_extract(path, '^/ershoufang/([a-z]+)', 1)
         WHEN page_kind = 'district_market' THEN regexp_extract(path, '^/fangjia/([a-z]+)', 1) END AS district_slug,
    CASE WHEN page_kind = 'band' THEN TRY_CAST(regexp_extract(path, '/p([0-9]+)$', 1) AS INTEGER)
         WHEN page_kind = 'list' THEN TRY_CAST(regexp_extract(path, 'p([0-9]+)$', 1) AS INTEGER) END AS band,
    CASE WHEN page_kind = 'list' THEN TRY_CAST(regexp_extract(path, '/pg([0-9]+)p', 1) AS INTEGER) END AS page_no,
    CASE WHEN page_kind = 'detail' THEN TRY_CAST(regexp_extract(path, '([0-9]+)\.html$', 1) AS BIGINT) END AS listing_id,
    fetch_ok
FROM kinds
