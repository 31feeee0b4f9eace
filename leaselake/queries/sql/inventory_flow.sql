WITH stock AS (
    SELECT DISTINCT ingested_at, next_date, neighborhood, id, unit_no
    FROM unit_history JOIN {{shared/stored_days}} USING (ingested_at)
    WHERE neighborhood IS NOT NULL
)
SELECT coalesce(n.ingested_at, o.next_date) AS ingested_at,
       coalesce(n.neighborhood, o.neighborhood) AS neighborhood,
       count(o.id) AS n_opening,
       count(*) - count(o.id) AS n_added,
       count(*) - count(n.id) AS n_removed,
       count(n.id) AS n_closing
FROM stock n
FULL JOIN (FROM stock WHERE next_date IS NOT NULL) o
    ON o.next_date = n.ingested_at AND o.neighborhood = n.neighborhood
   AND o.id = n.id AND o.unit_no = n.unit_no
GROUP BY ALL
