-- The rankings below read the loaded rows in place of the history.
WITH unit_history AS MATERIALIZED {{shared/loaded_rows}},
days AS (
    SELECT snapshot_date, prev_date, count(*) AS n_rows,
           count(*) FILTER (change_type = 'new') AS n_new,
           count(*) FILTER (change_type = 'updated') AS n_updated
    FROM {{shared/labeled_rows}}
    GROUP BY ALL
),
loaded AS (
    SELECT *, (SELECT count(*) FROM unit_history WHERE ingested_at = snapshot_date) AS n_loaded
    FROM days
)
SELECT snapshot_date, prev_date, n_new, n_updated, n_loaded, n_rows - n_loaded AS n_rejected,
       count(*) FILTER (ranking = 'management') AS n_managements,
       count(*) FILTER (ranking = 'neighborhood') AS n_neighborhoods,
       max(entry_name) FILTER (ranking = 'management' AND place = 1) AS best_management,
       max(entry_name) FILTER (ranking = 'neighborhood' AND place = 1) AS cheapest_neighborhood
FROM loaded
LEFT JOIN {{shared/placed_entries}} ON ingested_at = snapshot_date
GROUP BY ALL
