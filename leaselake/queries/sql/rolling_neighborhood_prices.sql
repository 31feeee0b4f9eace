WITH priced AS {{shared/priced_rows}}
SELECT d.ingested_at, d.neighborhood,
       count(*) FILTER (d.ingested_at - p.ingested_at < 7) AS n_rows,
       count(DISTINCT p.ingested_at) FILTER (d.ingested_at - p.ingested_at < 7) AS n_days,
       avg(ratio) FILTER (d.ingested_at - p.ingested_at < 7) AS week_price,
       avg(ratio) FILTER (d.ingested_at - p.ingested_at >= 7) AS prev_week_price
FROM (SELECT DISTINCT ingested_at, neighborhood FROM priced) d
JOIN priced p ON p.neighborhood = d.neighborhood AND d.ingested_at - p.ingested_at BETWEEN 0 AND 13
GROUP BY ALL
