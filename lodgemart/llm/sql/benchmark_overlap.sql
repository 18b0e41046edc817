WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, is_item, id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), words AS (
    SELECT row_id, is_item, id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), ahead AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM words
), occurrences AS (
    SELECT d.row_id, d.place, 13 AS size, i.id::VARCHAR AS item
    FROM ahead d JOIN ahead i ON d.words = i.words
    WHERE i.is_item AND NOT d.is_item AND len(i.words) = 13
    UNION ALL
    SELECT d.row_id, d.place, i.n, i.id::VARCHAR
    FROM ahead d JOIN ahead i ON d.word = i.word AND d.words[1:i.n] = i.words
    WHERE i.is_item AND NOT d.is_item AND i.n < 13 AND i.place = 0
), hits AS (
    SELECT row_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT row_id, item, unnest(range(place, place + size)) AS hit FROM occurrences)
    GROUP BY row_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (row_id)
WHERE NOT is_item
