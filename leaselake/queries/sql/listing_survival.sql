WITH spells AS (
    SELECT unit_beds, days_listed, is_open
    FROM {{listing_spells}} s
    JOIN {{shared/unit_days}} d
        ON d.id = s.id AND d.unit_no = s.unit_no AND d.ingested_at = s.first_seen
    WHERE unit_beds IS NOT NULL AND day_no > 1
),
lengths AS (
    SELECT unit_beds, days_listed,
           (SELECT count(*) FROM spells o
            WHERE o.unit_beds = s.unit_beds AND o.days_listed >= s.days_listed) AS n_at_risk,
           count(*) FILTER (NOT is_open) AS n_ended,
           count(*) FILTER (is_open) AS n_open
    FROM spells s
    GROUP BY unit_beds, days_listed
)
SELECT *,
       product(1 - n_ended / n_at_risk) OVER (PARTITION BY unit_beds ORDER BY days_listed)
           AS survival
FROM lengths
