-- English uses the Unicode root collation unchanged.
SELECT unit_id, name, unit_no, unit_avail, unit_price,
       row_number() OVER (
           ORDER BY icu_sort_key(name, 'en') NULLS LAST, unit_avail DESC NULLS LAST,
                    unit_price NULLS LAST, unit_id
       ) AS list_pos
FROM {{shared/latest_listings}}
