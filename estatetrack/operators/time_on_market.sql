-- Homes that left the site: how many, median days online and median price change, per city and district.
WITH snapshot AS (
    SELECT * FROM listing_snapshots
    QUALIFY row_number() OVER (PARTITION BY city, snapshot_date, listing_id ORDER BY crawled_at DESC) = 1
),
seen AS (
    SELECT city, listing_id, max(snapshot_date) AS last_day,
           regexp_replace(arg_max(district, snapshot_date), '^[\s\x{3000}\x{A0}]+|[\s\x{3000}\x{A0}]+$', '', 'g') AS district,
           arg_max({'d': listed_on}, snapshot_date).d AS listed_on,
           arg_min(total_price, snapshot_date)::DOUBLE AS first_price,
           arg_max(total_price, snapshot_date)::DOUBLE AS last_price
    FROM snapshot GROUP BY city, listing_id
),
gone AS (
    SELECT * FROM seen JOIN (SELECT city, max(snapshot_date) AS end_day FROM snapshot GROUP BY city) USING (city)
    WHERE last_day < end_day
)
SELECT city, district, count(*) AS n_left,
       median((last_day - listed_on)::DOUBLE) FILTER (WHERE last_day >= listed_on) AS median_days,
       median((last_price - first_price) * 100 / first_price) FILTER (WHERE first_price <> 0) AS median_change_pct
FROM gone GROUP BY city, district
