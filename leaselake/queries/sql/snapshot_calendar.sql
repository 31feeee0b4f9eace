WITH dates AS (
    SELECT unnest(generate_series(min(ingested_at), max(ingested_at), INTERVAL 1 DAY))::DATE
        AS calendar_date
    FROM unit_history
),
stored AS (
    SELECT calendar_date,
           (SELECT count(*) FROM unit_history WHERE ingested_at = calendar_date) AS n_rows,
           (SELECT max(ingested_at) FROM unit_history WHERE ingested_at < calendar_date)
               AS prev_date
    FROM dates
)
SELECT stored.*,
       (calendar_date - prev_date)::INTEGER AS days_since_prev,
       count(*) FILTER (run_mode = 'daily') AS n_daily_runs,
       count(*) FILTER (run_mode = 'replay') AS n_replays
FROM stored LEFT JOIN run_requests ON date_str = strftime(calendar_date, '%Y%m%d')
GROUP BY ALL
