WITH listed AS {{shared/unit_days}}
SELECT id, unit_no, next_date AS removed_on, ingested_at AS last_seen, unit_price AS last_price,
       NOT EXISTS (FROM listed p WHERE p.id = u.id AND p.ingested_at = u.next_date)
           AS property_gone,
       (SELECT min(b.ingested_at) FROM listed b
        WHERE b.id = u.id AND b.unit_no = u.unit_no AND b.ingested_at > u.ingested_at) AS back_on
FROM listed u
WHERE next_date IS NOT NULL
  AND NOT EXISTS (
      FROM listed n WHERE n.id = u.id AND n.unit_no = u.unit_no AND n.ingested_at = u.next_date
  )
