-- All rows of the latest day.
SELECT * FROM unit_history WHERE ingested_at = (SELECT max(ingested_at) FROM unit_history)
