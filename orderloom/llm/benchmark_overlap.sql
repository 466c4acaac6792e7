WITH texts AS (
    SELECT doc_id, NULL AS item_id, false AS is_item, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, true, text FROM benchmark
), worded AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE is_item AND len(words) > 0
), phrases AS (
    SELECT doc_id, item_id, is_item, width, unnest(list_transform(
        range(1, len(words) - width + 2),
        lambda i: {'start': i, 'phrase': array_to_string(words[i:i + width - 1], ' ')}),
        recursive := true)
    FROM worded, widths
    WHERE NOT is_item OR width = least(len(words), 10)
), hit_words AS (
    SELECT d.doc_id, i.item_id, unnest(range(d.start, d.start + d.width)) AS word
    FROM phrases d JOIN phrases i USING (phrase)
    WHERE i.is_item AND NOT d.is_item
)
SELECT w.doc_id, any_value(len(w.words)) AS n_words,
    count(DISTINCT h.word) AS n_hit,
    count(DISTINCT h.item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT h.item_id, ',' ORDER BY h.item_id), '')) AS items_sha256,
    count(h.word) > 0 AS contaminated
FROM worded w LEFT JOIN hit_words h USING (doc_id)
WHERE NOT w.is_item
GROUP BY w.doc_id
