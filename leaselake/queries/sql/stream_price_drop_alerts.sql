WITH rents AS (
    SELECT row_id, batch_no, id, unit_no, round_even(unit_price, 2) AS price
    FROM (FROM {{shared/typed_updates}} UNION ALL BY NAME FROM unit_state)
    WHERE isfinite(unit_price) AND price > 0
)
SELECT row_id, batch_no, id, unit_no,
       lag(price) OVER (PARTITION BY id, unit_no ORDER BY batch_no NULLS FIRST, row_id)
           AS old_price,
       price AS new_price
FROM rents
QUALIFY round(new_price * 100) * 100 <= round(old_price * 100) * 95
