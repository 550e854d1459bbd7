WITH texts AS (
    SELECT
        is_item,
        id,
        row_number() OVER () AS text_no,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
),
lengths AS (SELECT DISTINCT least(len(words), 13) AS n FROM texts WHERE is_item AND len(words) > 0),
windows AS (
    SELECT
        is_item,
        id,
        text_no,
        n,
        unnest(range(len(words) - n + 1)) AS start,
        unnest([array_to_string(words[i + 1:i + n], ' ') FOR i IN range(len(words) - n + 1)]) AS passage
    FROM texts, lengths
    WHERE NOT is_item OR n = least(len(words), 13)
),
hits AS (
    SELECT
        doc.text_no,
        len(list_distinct(flatten(list(range(doc.start, doc.start + doc.n))))) AS n_hit,
        list_sort(list_distinct(list(item.id::VARCHAR))) AS items
    FROM windows AS doc JOIN windows AS item USING (passage)
    WHERE item.is_item AND NOT doc.is_item
    GROUP BY doc.text_no
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (text_no)
WHERE NOT is_item
