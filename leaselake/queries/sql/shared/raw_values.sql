-- One row per raw row and field: the value unless it is missing, and what it converts to.
WITH cells AS (
    SELECT row_id, snapshot_date, field_name,
           CASE WHEN written NOT IN (
               '', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
               'NaN', '-NaN', 'nan', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
           ) THEN written END AS value
    FROM raw_units
    UNPIVOT INCLUDE NULLS (
        written FOR field_name IN (COLUMNS(* EXCLUDE (row_id, snapshot_date, landed_at)))
    )
),
parsed AS (
    SELECT *,
           regexp_replace(value, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS bare,
           CASE WHEN regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN try_cast(bare AS DOUBLE) END AS number,
           CASE WHEN regexp_full_match(split_part(bare, '.', 1), '[0-9]{8}')
                THEN try_strptime(split_part(bare, '.', 1), '%Y%m%d')::DATE END AS day
    FROM cells
)
SELECT row_id, snapshot_date, field_name, value,
       CASE WHEN field_name IN ('built', 'units', 'stories', 'num_ratings',
                                'unit_beds', 'unit_sqft')
            THEN CASE WHEN number = floor(number) THEN try_cast(number AS INTEGER)::VARCHAR END
            WHEN field_name IN ('rating', 'unit_baths', 'unit_price')
            THEN CASE WHEN isfinite(number) THEN number::VARCHAR END
            WHEN field_name = 'unit_avail' THEN day::VARCHAR
            ELSE value END AS converted
FROM parsed
