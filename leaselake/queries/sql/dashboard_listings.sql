SELECT unit_id, url, name, address, built, units, stories,
       unit_no, unit_beds, unit_baths, unit_price, unit_sqft,
       coalesce(strftime(unit_avail, '%Y/%m/%d'), '') AS avail_text,
       row_number() OVER (ORDER BY unit_price NULLS LAST, unit_id) AS list_pos,
       count(*) OVER () AS total_units
FROM {{shared/latest_listings}}
