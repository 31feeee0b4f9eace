-- The updates that have a key, with NaN as null and a real date or none.
SELECT * REPLACE (
    if(isnan(unit_baths), NULL, unit_baths) AS unit_baths,
    if(isnan(unit_price), NULL, unit_price) AS unit_price,
    try_strptime(
        regexp_extract(unit_avail, '^[\t-\r\x85\pZ]*([0-9]{8})[\t-\r\x85\pZ]*$', 1), '%Y%m%d'
    )::DATE AS unit_avail
)
FROM unit_updates
WHERE id IS NOT NULL AND unit_no IS NOT NULL
