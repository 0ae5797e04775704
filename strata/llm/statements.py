"""DuckDB versions of the reports in ``queries`` that are expressible in SQL. They read views named after the tables."""

REPETITION_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, start, words[start:start + 4] AS gram FROM texts, unnest(range(1, len(words) - 3)) AS starts(start)
), repeated AS (
    SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, gram) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_covered FROM repeated, range(5) AS steps(step) GROUP BY doc_id
), lined AS (
    SELECT *, list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM texts
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)
"""

_NORMALISED_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (
    SELECT doc_id, {_NORMALISED_WORDS_SQL} AS words FROM documents
), items AS (
    SELECT item_id, {_NORMALISED_WORDS_SQL} AS words, least(len(words), 10) AS size FROM benchmark
), item_windows AS (
    SELECT item_id, size, words[start:start + size - 1] AS gram
    FROM items, unnest(range(1, len(words) - size + 2)) AS starts(start) WHERE size > 0
), doc_windows AS (
    SELECT doc_id, start, words[start:start + size - 1] AS gram
    FROM docs, (SELECT DISTINCT size FROM item_windows), unnest(range(1, len(words) - size + 2)) AS starts(start)
), hits AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_covered, list(DISTINCT item_id::VARCHAR) AS item_ids
    FROM doc_windows JOIN item_windows USING (gram), unnest(range(size)) AS steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_covered, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(list_sort(item_ids), ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

ARCHIVE_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
        if(strlen(payload) >= 1000, nullif(max(page_id) OVER (PARTITION BY html), page_id), NULL) AS refers_to
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""
