WITH kept AS (FROM {{shared/unit_days}} WHERE city IS NOT NULL AND unit_price > 0),
factors AS (
    SELECT n.city, n.ingested_at, count(o.id) AS n_pairs,
           coalesce(geomean(n.unit_price::DOUBLE / o.unit_price::DOUBLE), 1) AS daily_factor
    FROM kept n
    LEFT JOIN kept o
        ON o.id = n.id AND o.unit_no = n.unit_no AND o.city = n.city AND o.ingested_at = n.prev_date
    GROUP BY n.city, n.ingested_at
)
SELECT *, 100 * product(daily_factor) OVER (PARTITION BY city ORDER BY ingested_at) AS rent_index
FROM factors
