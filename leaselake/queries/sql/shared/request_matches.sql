-- Each request with the listings that it matches on its own snapshot's day or on the latest.
WITH requests AS (
    SELECT DISTINCT *,
           (SELECT max(ingested_at) FROM {{shared/stored_days}}
            WHERE ingested_at <= make_timestamp(epoch_us(requested_at))::DATE) AS snapshot_date,
           if(min_rent > max_rent AND last_edited = 'max', max_rent, min_rent) AS low,
           if(min_rent > max_rent AND last_edited IS DISTINCT FROM 'max', min_rent, max_rent)
               AS high
    FROM search_requests
),
dated AS (
    SELECT *, snapshot_date AS day FROM requests
    UNION
    SELECT *, (SELECT max(ingested_at) FROM unit_history) FROM requests
)
SELECT r.request_id, r.snapshot_date, r.sort_column, r.sort_dir, h.*
FROM dated r
JOIN unit_history h ON h.ingested_at = r.day
WHERE (r.city IS NULL OR r.city = h.city)
  AND CASE WHEN r.beds IN ('0', '1', '2', '3', '4')
           THEN trunc(h.unit_beds) = try_cast(r.beds AS INT)
           WHEN r.beds = '5+' THEN h.unit_beds >= 5
           ELSE true END
  AND CASE WHEN r.baths IN ('1', '2') THEN trunc(h.unit_baths) = try_cast(r.baths AS INT)
           WHEN r.baths = '3+' THEN h.unit_baths >= 3
           ELSE true END
  AND coalesce(h.unit_price >= r.low, true) AND coalesce(h.unit_price <= r.high, true)
