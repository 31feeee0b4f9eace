WITH checked AS (
    SELECT *,
           CASE WHEN id IS NULL THEN 'id' WHEN unit_no IS NULL THEN 'unit_no' END AS null_key,
           CASE WHEN length(id) > 255 THEN 'id'
                WHEN length(url) > 255 THEN 'url'
                WHEN length(name) > 255 THEN 'name'
                WHEN length(tel) > 255 THEN 'tel'
                WHEN length(address) > 255 THEN 'address'
                WHEN length(city) > 255 THEN 'city'
                WHEN length(state) > 255 THEN 'state'
                WHEN length(zip) > 255 THEN 'zip'
                WHEN length(neighborhood) > 255 THEN 'neighborhood'
                WHEN length(management) > 255 THEN 'management'
                WHEN length(unit_no) > 255 THEN 'unit_no' END AS too_long,
           CASE WHEN abs(rating) >= 99.995 THEN 'rating'
                WHEN abs(unit_beds::BIGINT) >= 100 THEN 'unit_beds'
                WHEN abs(unit_baths) >= 99.95 THEN 'unit_baths'
                WHEN abs(unit_price) >= 99999999.995 THEN 'unit_price'
                WHEN abs(unit_sqft::BIGINT) >= 100000000 THEN 'unit_sqft' END AS out_of_range
    FROM {{shared/cleaned_rows}}
)
SELECT row_id, snapshot_date, id, unit_no,
       CASE WHEN null_key IS NOT NULL THEN 'null_key'
            WHEN too_long IS NOT NULL THEN 'too_long'
            ELSE 'out_of_range' END AS reject_reason,
       coalesce(null_key, too_long, out_of_range) AS bad_field
FROM checked
WHERE bad_field IS NOT NULL
