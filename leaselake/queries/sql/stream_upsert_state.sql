WITH state AS (
    SELECT * REPLACE (if(isnan(rating), NULL, rating) AS rating,
                      if(isnan(unit_baths), NULL, unit_baths) AS unit_baths,
                      if(isnan(unit_price), NULL, unit_price) AS unit_price)
    FROM unit_state
),
winners AS (
    SELECT * EXCLUDE (row_id, batch_no, snapshot_date),
           row_id AS last_row_id,
           count(*) OVER (PARTITION BY id, unit_no) AS n_updates
    FROM {{shared/typed_updates}}
    QUALIFY row_number() OVER (PARTITION BY id, unit_no ORDER BY batch_no DESC, row_id DESC) = 1
)
SELECT state.*, NULL::BIGINT AS last_row_id, 0::BIGINT AS n_updates
FROM state ANTI JOIN winners USING (id, unit_no)
UNION ALL BY NAME
SELECT winners.*, state.rating, state.num_ratings
FROM winners LEFT JOIN state USING (id, unit_no)
