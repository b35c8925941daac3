WITH raw AS (
    SELECT 'customers' AS table_name, customer_id AS id, customer_zip_code AS zip, customer_city AS c, customer_state AS s FROM customers
    UNION ALL SELECT 'sellers', seller_id, seller_zip_code, seller_city, seller_state FROM sellers
    UNION ALL SELECT 'geolocation', NULL, geolocation_zip_code, geolocation_city, geolocation_state FROM geolocation
),
trimmed AS (
    SELECT table_name, id, nullif(regexp_replace(zip, '^\s+|\s+$', '', 'g'), '') AS zip,
        nullif(regexp_replace(lower(strip_accents(c)), '^\s+|\s+$', '', 'g'), '') AS c,
        nullif(regexp_replace(upper(strip_accents(s)), '^\s+|\s+$', '', 'g'), '') AS s
    FROM raw
),
clean AS (
    SELECT table_name, id, CASE WHEN length(zip) < 5 THEN lpad(zip, 5, '0') ELSE zip END AS zip_code,
        regexp_replace(c, '\s+', ' ', 'g') AS city, regexp_replace(s, '\s+', ' ', 'g') AS state
    FROM trimmed
),
cities AS (
    SELECT zip_code, city AS usual_city FROM clean WHERE zip_code IS NOT NULL AND city IS NOT NULL GROUP BY zip_code, city
    QUALIFY row_number() OVER (PARTITION BY zip_code ORDER BY count(*) DESC, city) = 1
),
states AS (
    SELECT zip_code, state AS usual_state FROM clean WHERE zip_code IS NOT NULL AND state IS NOT NULL GROUP BY zip_code, state
    QUALIFY row_number() OVER (PARTITION BY zip_code ORDER BY count(*) DESC, state) = 1
)
SELECT table_name, id, zip_code, coalesce(city, usual_city) AS city, coalesce(state, usual_state) AS state
FROM clean LEFT JOIN cities USING (zip_code) LEFT JOIN states USING (zip_code)
WHERE table_name <> 'geolocation'
