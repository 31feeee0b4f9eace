-- The cleaned rows that the serving table takes, in its types.
SELECT snapshot_date AS ingested_at, row_id AS source_id,
       * EXCLUDE (row_id, snapshot_date, all_fields)
         REPLACE (rating::VARCHAR::DECIMAL(4, 2) AS rating,
                  unit_beds::DECIMAL(3, 1) AS unit_beds,
                  unit_baths::VARCHAR::DECIMAL(3, 1) AS unit_baths,
                  unit_price::VARCHAR::DECIMAL(10, 2) AS unit_price,
                  unit_sqft::DECIMAL(10, 2) AS unit_sqft)
FROM {{shared/cleaned_rows}}
WHERE row_id NOT IN (SELECT row_id FROM {{serving_rejects}})
