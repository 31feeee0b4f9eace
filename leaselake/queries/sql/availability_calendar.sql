WITH weeks AS (
    SELECT city,
           date_trunc('week', CASE
               WHEN unit_avail >= ingested_at THEN unit_avail
               ELSE greatest((unit_avail + INTERVAL 1 YEAR)::DATE, ingested_at)
           END)::DATE AS week_start,
           count(*) AS n_units,
           min(unit_price) AS min_price
    FROM {{shared/latest_listings}}
    WHERE city IS NOT NULL AND unit_avail IS NOT NULL
    GROUP BY ALL
)
SELECT city, week_start, n_units,
       sum(n_units) OVER (PARTITION BY city ORDER BY week_start)::BIGINT AS n_cumulative,
       min_price
FROM weeks
