SELECT ingested_at, neighborhood,
       ((sign(sum(millionths)) * ((abs(sum(millionths)) + 5000 * count(*)) // (10000 * count(*))))
           ::BIGINT * 0.01)::DECIMAL(12, 2) AS avg_price_per_sqft,
       count(*) AS unit_count
FROM {{shared/priced_rows}}
GROUP BY ALL
