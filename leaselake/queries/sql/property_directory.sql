WITH ordered AS (
    SELECT *, row_number() OVER (ORDER BY ingested_at, unit_id) AS recency FROM unit_history
)
SELECT id,
       -- arg_max passes over null values.
       arg_max(COLUMNS([
           'url', 'name', 'tel', 'address', 'city', 'state', 'zip', 'neighborhood',
           'built', 'units', 'stories', 'management', 'rating', 'num_ratings'
       ]), recency),
       min(ingested_at) AS first_seen,
       max(ingested_at) AS last_seen,
       count(DISTINCT unit_no) AS n_unit_nos,
       count(DISTINCT name) AS n_names
FROM ordered
GROUP BY id
