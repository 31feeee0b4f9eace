SELECT * REPLACE (row_number() OVER (ORDER BY list_pos) AS list_pos,
                  count(*) OVER () AS total_units)
FROM {{dashboard_listings}}
WHERE trunc(unit_beds) = 2 AND trunc(unit_baths) = 1
  AND (unit_price IS NULL OR unit_price BETWEEN 1000 AND 2500)
