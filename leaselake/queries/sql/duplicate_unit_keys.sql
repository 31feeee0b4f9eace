SELECT snapshot_date, id, unit_no,
       count(*) AS n_rows,
       count(DISTINCT all_fields) AS n_variants,
       max(row_id) AS kept_row_id,
       last(unit_price ORDER BY row_id) AS kept_price,
       min(unit_price) AS min_price,
       max(unit_price) AS max_price
FROM {{shared/cleaned_rows}}
GROUP BY ALL
HAVING count(*) > 1
