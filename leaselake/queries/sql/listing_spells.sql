WITH runs AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY id, unit_no ORDER BY day_no) AS run
    FROM {{shared/unit_days}}
)
SELECT id, unit_no,
       min(ingested_at) AS first_seen,
       max(ingested_at) AS last_seen,
       (last_seen - first_seen + 1)::INTEGER AS days_listed,
       count(*) AS n_snapshots,
       first(unit_price ORDER BY day_no) FILTER (unit_price IS NOT NULL) AS first_price,
       last(unit_price ORDER BY day_no) FILTER (unit_price IS NOT NULL) AS last_price,
       last_seen = (SELECT max(ingested_at) FROM unit_history) AS is_open
FROM runs
GROUP BY id, unit_no, run
