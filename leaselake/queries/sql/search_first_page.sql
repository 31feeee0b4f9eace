WITH matches AS (
    SELECT request_id, unit_id, unit_price,
           coalesce(sort_dir = 'desc', false) AS is_descending,
           CASE sort_column
               WHEN 'name' THEN NULL
               WHEN 'unit_sqft' THEN unit_sqft
               WHEN 'unit_avail' THEN unit_avail - DATE '1970-01-01'
               WHEN 'built' THEN built
               ELSE unit_price END AS number,
           CASE WHEN sort_column = 'name' THEN icu_sort_key(name, 'en') END AS spelling
    FROM {{shared/request_matches}}
    WHERE ingested_at = (SELECT max(ingested_at) FROM unit_history)
)
SELECT request_id,
       row_number() OVER (
           PARTITION BY request_id
           ORDER BY if(is_descending, -number, number) NULLS LAST,
                    if(is_descending, spelling, NULL) DESC NULLS LAST,
                    spelling NULLS LAST,
                    unit_id
       )::INTEGER AS list_pos,
       unit_id, unit_price
FROM matches
QUALIFY list_pos <= 10
