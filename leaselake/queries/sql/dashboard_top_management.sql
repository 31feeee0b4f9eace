SELECT place, entry_name AS management, score::DECIMAL(4, 2) AS avg_rating,
       n_counted AS rating_count, coalesce(score::VARCHAR, '0.00') AS rating_text
FROM {{stream_daily_rankings}}
WHERE ranking = 'management' AND ingested_at = (SELECT max(ingested_at) FROM unit_history)
