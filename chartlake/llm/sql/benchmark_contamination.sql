-- Stands alone.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), sizes AS (
    SELECT DISTINCT least(13, len(words)) AS size FROM texts WHERE is_item AND len(words) > 0
), stretches AS MATERIALIZED (
    SELECT serial, is_item, id, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[i:i + size - 1], ' ')
                   FOR i IN range(1, len(words) - size + 2)]) AS stretch
    FROM texts, sizes
    WHERE NOT is_item OR size = least(13, len(words))
), hits AS (
    SELECT serial, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT d.serial, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.size)) AS word
          FROM stretches d JOIN stretches i ON d.stretch = i.stretch AND i.is_item AND NOT d.is_item)
    GROUP BY serial
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (serial)
WHERE NOT is_item
