WITH placed AS {{shared/placed_entries}}
SELECT n.ingested_at, n.ranking, n.entry_name, n.score, n.place,
       o.place AS prev_place, o.place - n.place AS places_gained
FROM placed n
JOIN {{shared/stored_days}} d ON d.ingested_at = n.ingested_at
LEFT JOIN placed o
    ON o.ingested_at = d.prev_date AND o.ranking = n.ranking AND o.entry_name = n.entry_name
