SELECT request_id,
       count(*) AS n_new,
       count(DISTINCT id) AS n_properties,
       first(unit_id ORDER BY unit_price NULLS LAST, unit_id) AS cheapest_unit_id,
       min(unit_price) AS cheapest_price
FROM {{shared/request_matches}} m
JOIN {{shared/stored_days}} d USING (ingested_at)
WHERE d.next_date IS NULL
  AND NOT EXISTS (
      FROM unit_history p
      WHERE p.ingested_at = d.prev_date AND p.id = m.id AND p.unit_no = m.unit_no
  )
GROUP BY ALL
