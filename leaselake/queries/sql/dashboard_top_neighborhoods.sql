SELECT place, entry_name AS neighborhood, score AS avg_price_per_sqft,
       n_counted AS unit_count, '$' || score::VARCHAR AS price_text
FROM {{stream_daily_rankings}}
WHERE ranking = 'neighborhood' AND ingested_at = (SELECT max(ingested_at) FROM unit_history)
