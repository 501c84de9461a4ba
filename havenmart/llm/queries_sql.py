"""Straightforward DuckDB implementations of the corpus entry points that are expressible in SQL."""

BENCHMARK_DECONTAMINATION = r"""
WITH split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)),
item_windows AS (
    SELECT DISTINCT id AS item_id, width, array_to_string(words[p : p + width - 1], ' ') AS passage
    FROM (SELECT *, least(len(words), 13) AS width, unnest(range(1, len(words) - width + 2)) AS p
          FROM split WHERE is_item AND len(words) > 0)),
document_windows AS (
    SELECT id, width, unnest(range(1, len(words) - width + 2)) AS p,
           unnest([array_to_string(words[i : i + width - 1], ' ')
                   FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM split, (SELECT DISTINCT width FROM item_windows) WHERE NOT is_item),
hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS items
    FROM (SELECT id, item_id, unnest(range(p, p + width)) AS place
          FROM document_windows JOIN item_windows USING (width, passage))
    GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(hits.n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE NOT is_item
"""

SUBSTRING_DEDUP = r"""
WITH words AS (
    SELECT doc_id, unnest(split) AS word, generate_subscripts(split, 1) AS place, len(split) AS n
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS split FROM documents)),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS passage
    FROM words),
counted AS (
    SELECT *, place + 34 <= n AND count(*) OVER (PARTITION BY passage) > 1 AS repeated
    FROM windows),
marked AS (
    SELECT doc_id, word, place,
           bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM counted)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

LINE_DEDUP = r"""
WITH lines AS (
    SELECT *, trim(line, E' \t\r') AS bare
    FROM (SELECT doc_id, source, unnest(split) AS line, generate_subscripts(split, 1) AS place
          FROM (SELECT *, string_split(text, E'\n') AS split FROM documents))),
hosts AS (SELECT source, count(*) AS pages FROM documents GROUP BY source),
judged AS (
    SELECT lines.*, count(DISTINCT doc_id) OVER (PARTITION BY lines.source, bare) AS seen, pages
    FROM lines JOIN hosts ON lines.source IS NOT DISTINCT FROM hosts.source),
cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, E'\n' ORDER BY place)
                            FILTER (bare = '' OR seen < 5 OR seen / pages <= 0.02), '') AS kept
    FROM judged GROUP BY doc_id)
SELECT doc_id, source, coalesce(strlen(documents.text) - strlen(kept), 0) AS n_bytes_removed,
       kept AS text
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

SECRET_COUNTS = r"""
SELECT doc_id,
       len([v FOR v IN regexp_extract_all(whole,
            '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([a-z0-9+/_.=-]+)', 2)
            IF len(v) >= 6]) AS n_assign,
       len([v FOR v IN regexp_extract_all(whole, 'AKIA[A-Z0-9]+') IF len(v) >= 20]) AS n_access,
       len([v FOR v IN regexp_extract_all(whole, '[0-9a-f]+') IF len(v) >= 24]) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS whole FROM documents)
"""
