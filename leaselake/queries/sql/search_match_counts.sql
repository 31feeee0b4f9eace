WITH found AS (
    SELECT request_id, count(*) AS n
    FROM {{shared/request_matches}}
    WHERE ingested_at = snapshot_date
    GROUP BY ALL
)
SELECT DISTINCT request_id,
       (SELECT max(ingested_at) FROM {{shared/stored_days}}
        WHERE ingested_at <= make_timestamp(epoch_us(requested_at))::DATE) AS snapshot_date,
       coalesce(n, 0) AS total_units
FROM search_requests LEFT JOIN found USING (request_id)
