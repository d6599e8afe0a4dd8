-- One row per address with a successful reply; the earliest success wins.
WITH coords AS (
    SELECT request_id, address, requested_at,
        trim(regexp_extract(body, '<status(?:\s[^>]*)?>(.*?)</status\s*>', 1)) AS status,
        CASE WHEN regexp_matches(body, '<lng(?:\s[^>]*)?>(.*?)</lng\s*>') THEN trim(regexp_extract(body, '<lng(?:\s[^>]*)?>(.*?)</lng\s*>', 1)) END AS lng_s,
        CASE WHEN regexp_matches(body, '<lat(?:\s[^>]*)?>(.*?)</lat\s*>') THEN trim(regexp_extract(body, '<lat(?:\s[^>]*)?>(.*?)</lat\s*>', 1)) END AS lat_s,
        body
    FROM geocode_responses
),
parsed AS (
    SELECT *, coalesce(body IS NOT NULL AND status = '0' AND regexp_full_match(lng_s, '-?[0-9]+(\.[0-9]+)?')
        AND regexp_full_match(lat_s, '-?[0-9]+(\.[0-9]+)?') AND CAST(lng_s AS DOUBLE) <> 0, false) AS ok
    FROM coords
),
firsts AS (
    SELECT *, row_number() OVER (PARTITION BY address ORDER BY requested_at, request_id) AS rn FROM parsed WHERE ok
)
SELECT f.address, CAST(f.lng_s AS DOUBLE) AS lng, CAST(f.lat_s AS DOUBLE) AS lat, f.requested_at,
    CAST((SELECT count(*) FROM geocode_responses g WHERE g.address = f.address) AS BIGINT) AS n_requests
FROM firsts f WHERE rn = 1
