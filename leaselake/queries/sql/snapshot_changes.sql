SELECT * EXCLUDE (prev_date) FROM {{shared/labeled_rows}} WHERE change_type IS NOT NULL
