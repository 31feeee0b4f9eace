WITH counts AS (
    SELECT ingested_at, city, count(DISTINCT id) AS n_properties
    FROM {{shared/stored_days}}
    CROSS JOIN (SELECT DISTINCT city FROM unit_history WHERE city IS NOT NULL)
    LEFT JOIN unit_history USING (ingested_at, city)
    GROUP BY ALL
)
SELECT *,
       median(n_properties) OVER (
           PARTITION BY city ORDER BY ingested_at ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
       ) AS usual_properties,
       coalesce(n_properties < usual_properties / 2, false) AS is_alert
FROM counts
