"""DuckDB reference implementations of the corpus queries that can be fully expressed in SQL."""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original,
        unhex(sha1(coalesce(html, '')))::BIT AS bits
    FROM pages
)
SELECT page_id,
    strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + list_sum([get_bit(bits, (5 * digit + b)::INT) << (4 - b) FOR b IN range(5)])::INT
        ]
        FOR digit IN range(32)
    ], '') AS payload_digest,
    if(page_id IS DISTINCT FROM original, 'revisit', 'response') AS record_type,
    CASE WHEN page_id IS DISTINCT FROM original THEN original END AS refers_to
FROM payloads
"""

_TOKENIZE_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, {_TOKENIZE_SQL} AS words FROM documents
), items AS (
    SELECT item_id, {_TOKENIZE_SQL} AS words FROM benchmark
), windows AS (
    SELECT item_id, words[place : place + 9] AS run
    FROM items, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS places(place)
    WHERE len(words) > 0
), stretches AS (
    SELECT number, width, unnest([
        {{'place': place, 'run': words[place : place + width - 1]}}
        FOR place IN generate_series(1, len(words) - width + 1)
    ]) AS stretch
    FROM texts, (SELECT DISTINCT len(run) AS width FROM windows)
), hits AS (
    SELECT number, item_id, unnest(range(stretch.place, stretch.place + width)) AS word
    FROM stretches JOIN windows ON stretch.run = windows.run
), findings AS (
    SELECT number, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS item_ids
    FROM hits GROUP BY number
)
SELECT doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN findings USING (number)
"""
