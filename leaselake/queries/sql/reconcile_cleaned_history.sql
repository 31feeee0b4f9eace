WITH cleaned AS (
    SELECT * FROM {{shared/cleaned_rows}}
    WHERE id IS NOT NULL AND unit_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, id, unit_no ORDER BY row_id DESC) = 1
),
pairs AS (
    SELECT coalesce(snapshot_date, ingested_at) AS snapshot_date, row_id, unit_id,
           row_id IS NOT NULL AND unit_id IS NOT NULL AS is_in_both,
           coalesce(abs(c.unit_price - h.unit_price) < 0.005,
                    c.unit_price IS NULL AND h.unit_price IS NULL) AS is_same
    FROM cleaned c
    FULL JOIN {{shared/unit_days}} h
        ON h.ingested_at = c.snapshot_date AND h.id = c.id AND h.unit_no = c.unit_no
)
SELECT snapshot_date,
       count(*) FILTER (unit_id IS NULL) AS n_only_cleaned,
       count(*) FILTER (row_id IS NULL) AS n_only_history,
       count(*) FILTER (is_in_both AND is_same) AS n_same_price,
       count(*) FILTER (is_in_both AND NOT is_same) AS n_other_price
FROM pairs
GROUP BY ALL
