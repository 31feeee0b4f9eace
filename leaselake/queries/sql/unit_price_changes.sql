WITH steps AS (
    SELECT id, unit_no, ingested_at,
           lag(ingested_at) OVER by_date AS prev_date,
           lag(unit_price) OVER by_date AS old_price,
           unit_price AS new_price,
           min(unit_price) OVER (by_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lowest
    FROM {{shared/unit_days}}
    WHERE unit_price > 0
    WINDOW by_date AS (PARTITION BY id, unit_no ORDER BY ingested_at)
)
SELECT * EXCLUDE (lowest),
       new_price::DOUBLE / old_price::DOUBLE AS price_ratio,
       row_number() OVER (PARTITION BY id, unit_no ORDER BY ingested_at)::INTEGER AS change_no,
       new_price < lowest AS is_lowest
FROM steps
WHERE old_price <> new_price
