WITH buildings AS (
    SELECT ingested_at, id,
           last(management ORDER BY unit_id) AS management,
           last(units ORDER BY unit_id) AS size,
           count(DISTINCT unit_no) AS listed
    FROM unit_history
    GROUP BY ingested_at, id
)
SELECT ingested_at, management,
       count(*) AS n_properties,
       sum(listed)::BIGINT AS n_listed,
       sum(size)::BIGINT AS total_size,
       sum(listed) / sum(size) AS vacancy_rate
FROM buildings
WHERE management IS NOT NULL AND size > 0
GROUP BY ALL
