WITH versions AS (
    SELECT * FROM {{shared/typed_updates}}
    UNION ALL BY NAME
    SELECT * FROM unit_state
),
stripped AS (
    SELECT *,
           [regexp_replace(text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') FOR text IN
               [url, name, tel, address, city, state, zip, neighborhood, management]] AS texts
    FROM versions
),
forms AS (
    SELECT row_id, batch_no, id, unit_no,
           json_array(
               [CASE WHEN regexp_full_match(text, '[0-9]{8}')
                          AND try_strptime(text, '%Y%m%d') IS NOT NULL
                     THEN try_strptime(text, '%Y%m%d')::DATE::VARCHAR
                     WHEN regexp_full_match(
                         text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'
                     )
                     THEN round_even(try_cast(text AS DOUBLE), 2)::VARCHAR
                     ELSE text END FOR text IN texts],
               built, units, stories, unit_beds, unit_sqft, unit_avail,
               round_even(if(isnan(unit_baths), NULL, unit_baths), 2),
               round_even(if(isnan(unit_price), NULL, unit_price), 2)
           )::VARCHAR AS form
    FROM stripped
)
SELECT row_id, batch_no, id, unit_no,
       CASE WHEN lag(form) OVER in_order IS NULL THEN 'inserted'
            WHEN lag(form) OVER in_order <> form THEN 'updated' END AS change_type
FROM forms
WINDOW in_order AS (PARTITION BY id, unit_no ORDER BY batch_no NULLS FIRST, row_id)
QUALIFY row_id IS NOT NULL AND change_type IS NOT NULL
