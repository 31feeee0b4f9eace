WITH companies AS (
    SELECT id, ingested_at, arg_max(management, unit_id) AS company
    FROM unit_history
    WHERE management IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT id, ingested_at,
           lag(company) OVER (PARTITION BY id ORDER BY ingested_at) AS old_management,
           company AS new_management
    FROM companies
    QUALIFY old_management <> new_management
)
SELECT c.*,
       avg(unit_price) FILTER (h.ingested_at - c.ingested_at BETWEEN -7 AND -1) AS price_before,
       avg(unit_price) FILTER (h.ingested_at - c.ingested_at BETWEEN 0 AND 6) AS price_after
FROM changes c
LEFT JOIN unit_history h ON h.id = c.id AND h.unit_price > 0
GROUP BY ALL
