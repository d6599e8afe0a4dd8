-- Per city, day and page kind: requests, failures, retries, stored copies and URLs never fetched.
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
),
per_url AS (
    SELECT city, snapshot_date, page_kind, url, count(*) AS n, count(*) FILTER (WHERE NOT fetch_ok) AS failed,
        bool_or(fetch_ok) AS any_ok, count(DISTINCT attempt) AS attempts, max(attempt) AS max_attempt,
        min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
    FROM kinds GROUP BY ALL
)
SELECT city, snapshot_date, page_kind, CAST(sum(n) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_urls,
    CAST(sum(failed) AS BIGINT) AS n_failed, CAST(count(*) FILTER (WHERE NOT any_ok) AS BIGINT) AS n_never_ok,
    CAST(count(*) FILTER (WHERE attempts > 1) AS BIGINT) AS n_retried, CAST(sum(n) - sum(attempts) AS BIGINT) AS n_copies,
    CAST(max(max_attempt) AS INTEGER) AS max_attempt, min(first_fetch) AS first_fetch, max(last_fetch) AS last_fetch
FROM per_url GROUP BY city, snapshot_date, page_kind
