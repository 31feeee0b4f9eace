WITH shares AS (
    SELECT ingested_at, city, management, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY ingested_at, city) AS share
    FROM {{shared/unit_days}}
    WHERE city IS NOT NULL AND management IS NOT NULL
    GROUP BY ingested_at, city, management
)
SELECT ingested_at, city,
       sum(n)::BIGINT AS n_units,
       count(*) AS n_companies,
       first(management ORDER BY n DESC, management) AS leader,
       max(share) AS leader_share,
       sum(share * share) AS concentration
FROM shares
GROUP BY ALL
