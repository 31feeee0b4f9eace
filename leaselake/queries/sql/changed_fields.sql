WITH texts AS (
    SELECT ingested_at, prev_date,
           COLUMNS(* EXCLUDE (unit_id, ingested_at, day_no, prev_date, next_date))::VARCHAR
    FROM {{shared/unit_days}}
),
cells AS (
    FROM texts
    UNPIVOT INCLUDE NULLS (
        value FOR field_name IN (COLUMNS(* EXCLUDE (ingested_at, prev_date, id, unit_no)))
    )
)
SELECT n.ingested_at, n.id, n.unit_no, n.field_name, o.value AS old_value, n.value AS new_value
FROM cells n
JOIN cells o
    ON o.ingested_at = n.prev_date AND o.id = n.id AND o.unit_no = n.unit_no
   AND o.field_name = n.field_name
WHERE o.value IS DISTINCT FROM n.value
