WITH sums AS (
    SELECT ingested_at, management,
           sum((rating * 100)::HUGEINT * num_ratings) AS hundredths,
           sum(num_ratings) AS reviews,
           count(*) AS n_rated
    FROM (SELECT DISTINCT ingested_at, name, management, rating, num_ratings FROM unit_history)
    WHERE management IS NOT NULL AND num_ratings IS NOT NULL
    GROUP BY ALL
)
SELECT ingested_at, management,
       try_cast(
           (sign(hundredths) * sign(reviews)
            * ((2 * abs(hundredths) + abs(reviews)) // nullif(2 * abs(reviews), 0)))::BIGINT * 0.01
           AS DECIMAL(4, 2)
       ) AS avg_rating,
       reviews::BIGINT AS rating_count,
       n_rated
FROM sums
