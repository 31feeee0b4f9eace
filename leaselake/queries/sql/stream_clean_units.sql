SELECT * EXCLUDE (row_id) FROM {{clean_raw_snapshots}}
