WITH counts AS (
    SELECT snapshot_date,
           count(*) FILTER (change_type = 'new') AS n_new,
           count(*) FILTER (change_type = 'updated') AS n_updated
    FROM {{shared/labeled_rows}}
    GROUP BY ALL
)
SELECT run_id,
       if(run_mode = 'replay', 'Replay Successful - ', 'Daily Unit Update - ')
           || coalesce(date_str, 'N/A') AS subject,
       counts.*
FROM run_requests
LEFT JOIN counts ON strftime(snapshot_date, '%Y%m%d') = date_str
