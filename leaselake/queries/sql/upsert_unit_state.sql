SELECT * EXCLUDE (last_row_id, n_updates) FROM {{stream_upsert_state}}
