WITH names AS (
    SELECT id, city, regexp_replace(lower(name), '[^a-z0-9]', '', 'g') AS letters
    FROM unit_history
    WHERE name IS NOT NULL AND city IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC, unit_id DESC) = 1
),
sets AS (
    SELECT id, city,
           list_distinct([letters[n:n + 2] FOR n IN range(1, length(letters) - 1)]) AS grams
    FROM names
    WHERE length(letters) >= 3
)
SELECT a.id AS id_a, b.id AS id_b, a.city,
       len(list_intersect(a.grams, b.grams)) / len(list_distinct(a.grams || b.grams)) AS similarity
FROM sets a JOIN sets b ON a.city = b.city AND a.id < b.id
WHERE similarity >= 0.7
