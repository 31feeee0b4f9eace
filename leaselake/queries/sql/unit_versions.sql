WITH runs AS (
    SELECT *,
           day_no - row_number() OVER (
               PARTITION BY id, unit_no, unit_beds, unit_baths, unit_sqft, unit_price
               ORDER BY day_no
           ) AS run
    FROM {{shared/unit_days}}
)
SELECT id, unit_no,
       row_number() OVER (PARTITION BY id, unit_no ORDER BY min(day_no))::INTEGER AS version_no,
       unit_beds, unit_baths, unit_sqft, unit_price,
       min(ingested_at) AS valid_from,
       last(next_date ORDER BY day_no) AS valid_to
FROM runs
GROUP BY id, unit_no, unit_beds, unit_baths, unit_sqft, unit_price, run
