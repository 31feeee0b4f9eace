SELECT row_id, snapshot_date, prev_date, id, unit_no, change_type
FROM {{shared/labeled_rows}}
WHERE change_type IS NOT NULL
