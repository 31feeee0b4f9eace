WITH counts AS (
    SELECT u.batch_no,
           count(*) AS n_rows,
           count(*) FILTER (u.id IS NULL OR u.unit_no IS NULL) AS n_rejected,
           count(*) FILTER (change_type = 'inserted') AS n_inserted,
           count(*) FILTER (change_type = 'updated') AS n_updated
    FROM unit_updates u LEFT JOIN {{upsert_change_log}} USING (row_id)
    GROUP BY ALL
)
SELECT *,
       n_rows - n_rejected - n_inserted - n_updated AS n_unchanged,
       ((SELECT count(*) FROM unit_state) + sum(n_inserted) OVER (ORDER BY batch_no))::BIGINT
           AS n_total
FROM counts
