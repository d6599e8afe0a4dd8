-- The stored per-district prices in long form; a district named twice keeps its first element.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY city, snapshot_date ORDER BY written_at DESC) AS rn FROM summary_history
    ) WHERE rn = 1
),
long AS (
    SELECT city, snapshot_date, e.district AS district, e.avg_unit_price AS price, i AS position
    FROM latest, LATERAL (SELECT unnest(district_prices) AS e, generate_subscripts(district_prices, 1) AS i)
),
firsts AS (
    SELECT *, row_number() OVER (PARTITION BY city, snapshot_date, district ORDER BY position) AS rn FROM long
)
SELECT city, snapshot_date, district, CAST(position AS INTEGER) AS position, CASE WHEN regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round_even(CAST(price AS DECIMAL(38, 18)), 2) AS DECIMAL(14, 2)) END AS avg_unit_price
FROM firsts WHERE rn = 1
