-- The words of each document that lie in ten-word windows of benchmark items, or in shorter items.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM {{lowered_texts documents}}
), items AS (
    SELECT item_id::VARCHAR AS item_id,
        regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
        least(len(words), 10) AS size
    FROM {{lowered_texts benchmark}}
), windows AS (
    SELECT item_id, size, unnest([
        array_to_string(words[i:i + size - 1], ' ') FOR i IN generate_series(1, len(words) - size + 1)
    ]) AS passage
    FROM items WHERE size > 0
), passages AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - size + 1)) AS start, unnest([
        array_to_string(words[i:i + size - 1], ' ') FOR i IN generate_series(1, len(words) - size + 1)
    ]) AS passage
    FROM texts, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS ids
    FROM (
        SELECT doc_id, item_id, unnest(range(start, start + size)) AS word
        FROM passages JOIN windows USING (passage)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
