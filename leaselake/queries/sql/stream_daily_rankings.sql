SELECT * FROM {{shared/placed_entries}} WHERE place <= 5
