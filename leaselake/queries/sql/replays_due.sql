WITH runs AS (
    SELECT date_str,
           max(if(run_mode = 'replay', triggered_at,
                  to_timestamp((floor(epoch(triggered_at) / 86400) + 1) * 86400))) AS covered_until
    FROM run_requests
    GROUP BY date_str
)
SELECT snapshot_date, covered_until,
       max(landed_at) AS last_landed_at,
       count(*) AS n_rows,
       count(*) FILTER (covered_until IS NULL OR landed_at >= covered_until) AS n_missed,
       n_missed > 0 AS is_replay_due
FROM raw_units LEFT JOIN runs ON date_str = strftime(snapshot_date, '%Y%m%d')
GROUP BY snapshot_date, covered_until
