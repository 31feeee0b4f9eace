SELECT city,
       if(r.beds IN ('0', '1', '2', '3', '4', '5+'), r.beds, 'X') AS beds,
       count(*) AS n_requests,
       count(*) FILTER (total_units = 0) AS n_empty,
       avg(total_units) AS avg_matches,
       avg(if(min_rent > max_rent AND last_edited IS DISTINCT FROM 'max', min_rent, max_rent))
           FILTER (total_units = 0) AS avg_unmet_budget
FROM (SELECT DISTINCT * FROM search_requests) r
JOIN {{search_match_counts}} USING (request_id)
WHERE snapshot_date IS NOT NULL
GROUP BY ALL
