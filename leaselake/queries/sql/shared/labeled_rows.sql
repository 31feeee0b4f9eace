-- Every cleaned row as 'new', 'updated' or null against the closest earlier day.
WITH cleaned AS {{shared/cleaned_rows}},
days AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date
    FROM (SELECT DISTINCT snapshot_date FROM cleaned)
),
standing AS (
    SELECT * FROM cleaned
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, id, unit_no ORDER BY row_id DESC) = 1
)
SELECT c.row_id, c.snapshot_date, d.prev_date,
       CASE WHEN s.row_id IS NULL THEN 'new'
            WHEN s.all_fields <> c.all_fields THEN 'updated' END AS change_type,
       c.* EXCLUDE (row_id, snapshot_date, all_fields)
FROM cleaned c
JOIN days d ON d.snapshot_date = c.snapshot_date
LEFT JOIN standing s
    ON s.snapshot_date = d.prev_date
   AND s.id IS NOT DISTINCT FROM c.id AND s.unit_no IS NOT DISTINCT FROM c.unit_no
