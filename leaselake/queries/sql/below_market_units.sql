WITH compared AS (
    SELECT unit_id, ingested_at, id, unit_no, unit_price,
           count(*) OVER peers AS n_peers,
           median((unit_price * 100)::BIGINT) OVER peers AS median_cents
    FROM unit_history
    WHERE city IS NOT NULL AND neighborhood IS NOT NULL AND unit_beds IS NOT NULL AND unit_price > 0
    WINDOW peers AS (PARTITION BY ingested_at, city, neighborhood, unit_beds)
)
SELECT * EXCLUDE (median_cents),
       median_cents / 100 AS peer_median,
       unit_price::DOUBLE / peer_median AS price_ratio
FROM compared
WHERE n_peers >= 5 AND (unit_price * 500)::BIGINT < median_cents * 4
