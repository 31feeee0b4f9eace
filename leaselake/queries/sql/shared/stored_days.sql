-- The history's days, each with its neighbors.
SELECT ingested_at,
       row_number() OVER by_date AS day_no,
       lag(ingested_at) OVER by_date AS prev_date,
       lead(ingested_at) OVER by_date AS next_date
FROM (SELECT DISTINCT ingested_at FROM unit_history)
WINDOW by_date AS (ORDER BY ingested_at)
