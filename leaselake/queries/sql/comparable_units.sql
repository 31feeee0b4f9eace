WITH listings AS (FROM {{shared/latest_listings}} WHERE unit_price > 0 AND unit_sqft > 0)
SELECT a.unit_id,
       row_number() OVER (
           PARTITION BY a.unit_id ORDER BY abs(a.unit_sqft - b.unit_sqft), b.unit_id
       )::INTEGER AS place,
       b.unit_id AS comp_unit_id,
       abs(a.unit_sqft - b.unit_sqft)::DECIMAL(10, 2) AS sqft_gap,
       (a.unit_price - b.unit_price)::DECIMAL(10, 2) AS price_gap
FROM listings a JOIN listings b USING (city, neighborhood, unit_beds)
WHERE a.id <> b.id
QUALIFY place <= 5
