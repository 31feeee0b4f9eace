SELECT to_timestamp((floor(epoch(requested_at) / 21600) - steps_back) * 21600) AS window_start,
       city,
       count(*) AS n_requests,
       avg(max_rent) AS avg_max_rent
FROM (SELECT DISTINCT * FROM search_requests), range(4) AS windows(steps_back)
WHERE city IS NOT NULL
GROUP BY ALL
