SELECT ingested_at, city, unit_beds, count(*) AS n_rows,
       quantile_cont(unit_price::DOUBLE, 0.25) AS p25,
       quantile_cont(unit_price::DOUBLE, 0.50) AS p50,
       quantile_cont(unit_price::DOUBLE, 0.75) AS p75
FROM unit_history
WHERE city IS NOT NULL AND unit_beds IS NOT NULL AND unit_price > 0
GROUP BY ALL
