-- The stored history parsed into typed figures, one row per city and day.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY city, snapshot_date ORDER BY written_at DESC) AS rn FROM summary_history
    ) WHERE rn = 1
)
SELECT city, snapshot_date, n_listings, CASE WHEN regexp_full_match(avg_unit_price, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round_even(CAST(avg_unit_price AS DECIMAL(38, 18)), 2) AS DECIMAL(14, 2)) END AS avg_unit_price,
    n_deals, n_added, n_removed, n_drops,
    CASE WHEN regexp_full_match(regexp_replace(avg_drop_pct, '%$', ''), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round_even(CAST(regexp_replace(avg_drop_pct, '%$', '') AS DECIMAL(38, 18)), 2) AS DECIMAL(8, 2)) END AS avg_drop_pct,
    n_rises,
    CASE WHEN regexp_full_match(regexp_replace(avg_rise_pct, '%$', ''), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round_even(CAST(regexp_replace(avg_rise_pct, '%$', '') AS DECIMAL(38, 18)), 2) AS DECIMAL(8, 2)) END AS avg_rise_pct,
    CASE WHEN regexp_full_match(regexp_replace(site_new_listings, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[0-9]+') THEN TRY_CAST(regexp_replace(site_new_listings, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) END AS site_new_listings, CASE WHEN regexp_full_match(regexp_replace(site_new_customers, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[0-9]+') THEN TRY_CAST(regexp_replace(site_new_customers, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) END AS site_new_customers, CASE WHEN regexp_full_match(regexp_replace(site_viewings, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[0-9]+') THEN TRY_CAST(regexp_replace(site_viewings, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) END AS site_viewings,
    written_at
FROM latest
