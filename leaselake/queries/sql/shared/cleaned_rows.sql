-- The cleaned layer with NaN read as null, and each row's fields as one comparable text.
SELECT *,
       json_array(id, url, name, tel, address, city, state, zip, neighborhood, built, units,
                  stories, management, rating, num_ratings, unit_no, unit_beds, unit_baths,
                  unit_price, unit_sqft, unit_avail)::VARCHAR AS all_fields
FROM (
    SELECT * REPLACE (if(isnan(rating), NULL, rating) AS rating,
                      if(isnan(unit_baths), NULL, unit_baths) AS unit_baths,
                      if(isnan(unit_price), NULL, unit_price) AS unit_price)
    FROM cleaned_units
)
