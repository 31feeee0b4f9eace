SELECT ingested_at,
       (3 - grouping(state) - grouping(city) - grouping(neighborhood))::INTEGER AS geo_depth,
       state, city, neighborhood,
       count(*) AS n_rows,
       count(DISTINCT id) AS n_properties,
       avg(unit_price::DOUBLE) AS avg_price,
       avg(unit_price::DOUBLE / unit_sqft::DOUBLE) FILTER (unit_sqft > 0) AS avg_price_per_sqft
FROM unit_history
GROUP BY ingested_at, ROLLUP (state, city, neighborhood)
