-- City code of each geocoded address by the longest city name followed by 市 that begins it.
WITH addresses AS (SELECT DISTINCT address FROM geocode_responses),
matches AS (
    SELECT a.address, c.city, length(c.city_name) AS len
    FROM addresses a JOIN cities c ON starts_with(a.address, c.city_name || '市')
)
SELECT a.address, (SELECT arg_max(m.city, m.len) FROM matches m WHERE m.address = a.address) AS city
FROM addresses a
