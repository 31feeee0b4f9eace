SELECT management, count(*) AS approx_rows, sum(count(*)) OVER ()::BIGINT AS n_total
FROM unit_history
WHERE management IS NOT NULL
GROUP BY management
QUALIFY approx_rows * 100 >= n_total
