WITH spelled AS (
    SELECT *, count(*) OVER (PARTITION BY ingested_at, neighborhood) AS n_so_spelled
    FROM {{shared/priced_rows}}
)
SELECT ingested_at,
       first(spelled.neighborhood ORDER BY n_so_spelled DESC, spelled.neighborhood) AS neighborhood,
       count(DISTINCT spelled.neighborhood) AS n_spellings,
       count(*) AS unit_count,
       ((sign(sum(millionths)) * ((abs(sum(millionths)) + 5000 * count(*)) // (10000 * count(*))))
           ::BIGINT * 0.01)::DECIMAL(12, 2) AS avg_price_per_sqft
FROM spelled
GROUP BY ingested_at, lower(strip_accents(spelled.neighborhood))
