WITH choices AS (
    SELECT *,
           (beds = 'X' OR beds = trunc(unit_beds)::INT::VARCHAR OR beds = '5+' AND unit_beds >= 5)
           AND (baths = 'X' OR baths = trunc(unit_baths)::INT::VARCHAR
                OR baths = '3+' AND unit_baths >= 3) AS passes
    FROM {{shared/latest_listings}},
         unnest(['X', '0', '1', '2', '3', '4', '5+']) AS bed_options(beds),
         unnest(['X', '1', '2', '3+']) AS bath_options(baths)
    WHERE city IS NOT NULL
)
SELECT city, beds, baths,
       count(*) FILTER (passes) AS total_units,
       min(unit_price) FILTER (passes) AS min_price,
       max(unit_price) FILTER (passes) AS max_price
FROM choices
GROUP BY ALL
