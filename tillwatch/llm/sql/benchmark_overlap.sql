WITH texts AS (
    SELECT doc_id, item_id, is_item,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (
        SELECT doc_id, text, false AS is_item FROM documents
        UNION ALL BY NAME
        SELECT item_id, text, true AS is_item FROM benchmark
    )
), places AS (
    SELECT doc_id, item_id, is_item,
        least(len(words), 10) AS width,
        unnest(range(1, len(words) + 1)) AS place,
        unnest([words[n:n + 9] FOR n IN range(1, len(words) + 1)]) AS ahead
    FROM texts
), windows AS (
    SELECT DISTINCT item_id, width, ahead AS phrase FROM places WHERE is_item AND len(ahead) = width
), phrases AS (
    SELECT doc_id, place, ahead[1:widths.width] AS phrase
    FROM places JOIN (SELECT DISTINCT width FROM windows) AS widths ON widths.width <= len(ahead)
    WHERE NOT is_item
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit
    FROM phrases JOIN windows USING (phrase)
), found AS (
    SELECT doc_id,
        count(DISTINCT hit) AS n_hit,
        count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM hits
    GROUP BY doc_id
)
SELECT doc_id,
    len(words) AS n_words,
    coalesce(found.n_hit, 0) AS n_hit,
    coalesce(found.n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256,
    found.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (doc_id)
WHERE NOT is_item
