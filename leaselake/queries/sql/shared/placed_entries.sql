-- Both rankings of every day, with each entry's place.
SELECT ingested_at, 'management' AS ranking,
       row_number() OVER (
           PARTITION BY ingested_at
           ORDER BY avg_rating DESC NULLS LAST, rating_count DESC, management
       )::INTEGER AS place,
       management AS entry_name, avg_rating::DECIMAL(12, 2) AS score, rating_count AS n_counted
FROM {{management_ratings}}
UNION ALL
SELECT ingested_at, 'neighborhood',
       row_number() OVER (
           PARTITION BY ingested_at ORDER BY avg_price_per_sqft, neighborhood
       )::INTEGER,
       neighborhood, avg_price_per_sqft, unit_count
FROM {{neighborhood_prices}}
