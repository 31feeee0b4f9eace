WITH cells AS (
    SELECT *, value IS NOT NULL AND converted IS NULL AS is_invalid,
           count(*) OVER (PARTITION BY snapshot_date, field_name, value) AS n_alike
    FROM {{shared/raw_values}}
)
SELECT snapshot_date, field_name,
       count(*) AS n_rows,
       count(*) - count(value) AS n_missing,
       count(*) FILTER (is_invalid) AS n_invalid,
       first(value ORDER BY n_alike DESC, value) FILTER (is_invalid) AS top_invalid
FROM cells
GROUP BY ALL
