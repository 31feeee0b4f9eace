WITH labeled AS {{shared/labeled_rows}}
SELECT n.snapshot_date,
       CASE WHEN n.unit_price IS DISTINCT FROM o.unit_price THEN 'rent'
            WHEN (n.unit_beds, n.unit_baths, n.unit_sqft)
                 IS DISTINCT FROM (o.unit_beds, o.unit_baths, o.unit_sqft) THEN 'floor_plan'
            WHEN (n.url, n.name, n.tel, n.address, n.city, n.state, n.zip, n.neighborhood,
                  n.built, n.units, n.stories, n.management)
                 IS DISTINCT FROM
                 (o.url, o.name, o.tel, o.address, o.city, o.state, o.zip, o.neighborhood,
                  o.built, o.units, o.stories, o.management) THEN 'property'
            WHEN (n.rating, n.num_ratings) IS DISTINCT FROM (o.rating, o.num_ratings) THEN 'reviews'
            WHEN n.unit_avail = n.snapshot_date AND o.unit_avail = o.snapshot_date
                 THEN 'date_rolled'
            ELSE 'move_in' END AS cause,
       count(*) AS n_updated
FROM labeled n
JOIN labeled o
    ON o.snapshot_date = n.prev_date
   AND o.id IS NOT DISTINCT FROM n.id AND o.unit_no IS NOT DISTINCT FROM n.unit_no
WHERE n.change_type = 'updated'
  AND o.row_id IN (SELECT max(row_id) FROM cleaned_units GROUP BY snapshot_date, id, unit_no)
GROUP BY ALL
