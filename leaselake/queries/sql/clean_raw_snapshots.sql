WITH converted AS (
    SELECT row_id, snapshot_date, map_from_entries(list((field_name, converted))) AS f
    FROM {{shared/raw_values}}
    GROUP BY ALL
)
SELECT min(row_id) AS row_id, snapshot_date,
       f['id'] AS id, f['url'] AS url, f['name'] AS name, f['tel'] AS tel,
       f['address'] AS address, f['city'] AS city, f['state'] AS state, f['zip'] AS zip,
       f['neighborhood'] AS neighborhood, f['built']::INTEGER AS built,
       f['units']::INTEGER AS units, f['stories']::INTEGER AS stories,
       f['management'] AS management, f['rating']::DOUBLE AS rating,
       f['num_ratings']::INTEGER AS num_ratings, f['unit_no'] AS unit_no,
       f['unit_beds']::INTEGER AS unit_beds, f['unit_baths']::DOUBLE AS unit_baths,
       round_even(f['unit_price']::DOUBLE, 2) AS unit_price,
       f['unit_sqft']::INTEGER AS unit_sqft, f['unit_avail']::DATE AS unit_avail
FROM converted
GROUP BY ALL
