SELECT * EXCLUDE (unit_id, ingested_at, day_no, prev_date, next_date),
       min(ingested_at) OVER whole_key AS first_seen,
       ingested_at AS last_seen,
       count(*) OVER whole_key AS n_days,
       next_date IS NULL AS is_listed
FROM {{shared/unit_days}}
WINDOW whole_key AS (PARTITION BY id, unit_no)
QUALIFY ingested_at = max(ingested_at) OVER whole_key
